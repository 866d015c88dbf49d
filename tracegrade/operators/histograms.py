"""Equal-width histograms as DataFrames, including empty bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tracegrade.operators.frequencies import Frequencies
from tracegrade.runtime.bounds import broadcast_if_small
from tracegrade.runtime.storage import checkpoint

# A single extreme outlier can produce a huge number of bins, so they are generated in batches of this size.
_BINS_PER_BATCH = 100_000

_BIN_RANGE_EXPRS = [
    "IF(min_value = max_value, min_value - 0.5D, min_value) AS low",
    "IF(min_value = max_value, max_value + 0.5D, max_value) AS high",
]
_FREEDMAN_DIACONIS = (
    "IF(q1 = q3, 1, ceil((max_value - min_value) / (2 * (q3 - q1) * pow(n, -1D / 3))))"
)


def histogram(values: Frequencies, bins: int | None = None) -> DataFrame:
    """Return ``(column_name, *by, bin_no, bin_left, bin_right, n)``, binning each group over its own range.

    If ``bins`` is omitted, the Freedman-Diaconis rule sets the number of bins. The last bin includes the maximum,
    and a constant column is centred in a range of width 1.
    """
    keys = values.keys
    if bins is None:
        counts = values.ordered
        summary = values.statistics().withColumn("bins", expr(_FREEDMAN_DIACONIS))
    else:
        counts = values.stored().present
        min_max = counts.groupBy(*keys).agg(
            F.min("value").alias("min_value"), F.max("value").alias("max_value")
        )
        summary = min_max.withColumn("bins", lit(bins).cast("long"))
    bin_specs = checkpoint(summary.selectExpr(*keys, *_BIN_RANGE_EXPRS, "bins"))

    bin_no = expr(
        "least(floor(try_divide((value - low) * bins, high - low)), bins - 1) AS bin_no"
    )
    bin_counts = (
        counts.join(broadcast_if_small(bin_specs), keys)
        .groupBy(*keys, bin_no)
        .agg(F.sum("n").alias("n"))
    )
    batches = bin_specs.selectExpr(
        "*", f"explode(sequence(0L, bins - 1, {_BINS_PER_BATCH}L)) AS first_bin"
    )
    all_bins = batches.repartition(*keys, "first_bin").selectExpr(
        "*",
        f"explode(sequence(first_bin, least(first_bin + {_BINS_PER_BATCH}, bins) - 1)) AS bin_no",
    )
    return all_bins.join(bin_counts, [*keys, "bin_no"], "left").selectExpr(
        *keys,
        "bin_no",
        "low + bin_no * (high - low) / bins AS bin_left",
        "low + (bin_no + 1) * (high - low) / bins AS bin_right",
        "coalesce(n, 0) AS n",
    )
