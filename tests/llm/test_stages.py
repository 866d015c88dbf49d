from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from tracegrade.runtime.storage import materialize


class FakeFilterStages:
    """Fake stages that each drop ids divisible by a given number, recording their calls and the table paths used."""

    def __init__(self):
        self.calls = []
        self.tables = []
        self.failing = None

    def stage(self, divisor):
        def drop_multiples(spark, docs, data_dir):
            filtered_df = materialize(docs.filter(col("doc_id") % divisor != 0))
            self.calls.append(divisor)
            self.tables += [
                Path(urlparse(df.inputFiles()[0]).path) for df in (docs, filtered_df)
            ]
            n_tokens = raise_error("lost") if divisor == self.failing else lit(4)
            return filtered_df.withColumn("n_tokens", n_tokens.cast("long"))

        return f"without-{divisor}", drop_multiples


@pytest.fixture
def sieves(monkeypatch):
    fake_stages = FakeFilterStages()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [fake_stages.stage(divisor) for divisor in (2, 3, 5)]
    )
    return fake_stages


@pytest.fixture
def tables(tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(pa.table({"doc_id": range(12)}), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.collect())


def test_run_deletes_intermediate_tables_and_keeps_input_and_final_output(
    spark, sieves, tables
):
    assert collect_doc_ids(corpus_pipeline.run(spark, tables)) == [1, 7, 11]
    assert [path.exists() for path in sieves.tables] == [True] + [False] * 5


def test_resumes_from_failed_stage_and_restarts_when_inputs_change(
    spark, sieves, tables, tmp_path
):
    checkpoint_dir = str(tmp_path / "run [1]")
    sieves.failing = 3
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_resumable(spark, tables, checkpoint_dir)
    sieves.failing = None
    for _ in range(2):
        resumed_df = corpus_pipeline.run_resumable(spark, tables, checkpoint_dir)
        assert sieves.calls == [2, 3, 3, 5]

    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "labels.parquet")
    assert (
        collect_doc_ids(corpus_pipeline.run_resumable(spark, tables, checkpoint_dir))
        == collect_doc_ids(resumed_df)
        == [1, 7, 11]
    )
    assert sieves.calls[4:] == [2, 3, 5] and not any(
        temp_path.exists() for temp_path in sieves.tables[1::2]
    )


def test_cli_checkpoints_every_stage_and_prints_counts(
    spark, sieves, tables, tmp_path, capsys
):
    corpus_pipeline.main(["--input", tables, "--output", str(tmp_path / "output")])
    assert len(list(tmp_path.glob("output/*/*/*/_SUCCESS"))) == 3
    assert "|3|12|" in capsys.readouterr().out.replace(" ", "")
