"""DuckDB reference query for the metadata in the saved model definitions."""

from tracegrade.plans.common_sql import TRAINABLE, class_name

CLASS_WEIGHTS = f"""
WITH sizes AS (
    SELECT nsp::INT AS nsp, count(*) AS c, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t FROM {TRAINABLE} GROUP BY 1
), split AS (
    SELECT nsp, t * c // n + if(
               row_number() OVER (ORDER BY t * c % n DESC, nsp) <= t - sum(t * c // n) OVER (), 1, 0) AS n_test,
           c - n_test AS n_train
    FROM sizes
)
SELECT unnest(['forest', 'logreg', 'svm', 'boosted']) AS model_name, * FROM (
    SELECT nsp, {class_name("nsp")} AS class_name, nsp - 1 AS class_index, n_train::BIGINT AS n_train,
           n_test::BIGINT AS n_test, sum(n_train) OVER () / (count(*) OVER () * n_train) AS class_weight,
           17 AS n_features
    FROM split WHERE n_train > 0
)
"""
