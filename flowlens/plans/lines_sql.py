"""Reference SQL (DuckDB) for the jobs over raw capture lines (``conn_lines``)."""

from __future__ import annotations

from flowlens.functions.validation import DECIMAL_PATTERN
from flowlens.plans.records_sql import q, svm_steps, unit_hash
from flowlens.schema import CATEGORICAL_FEATURES, LABEL, LINE_FIELDS, NUMERIC_FEATURES, NUMERIC_POSITIONS

# White space removed at line edges; the same characters as the Spark jobs use.
WHITE_SPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
               "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
NUMBER = DECIMAL_PATTERN.strip("^$")

_NUMBERS_OK = " AND ".join(
    f"coalesce(regexp_full_match(f[{p + 1}], '{NUMBER}'), false)" for p in NUMERIC_POSITIONS)

CLASSIFIED = f"""
parts AS (SELECT line_id, file_name, line_no, line, string_split(line, ',') AS f FROM conn_lines),
classified AS (
  SELECT *, CASE WHEN regexp_full_match(line, '{WHITE_SPACE}*') THEN 'blank'
                 WHEN len(f) <> 42 THEN 'field_count'
                 WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number' END AS reason
  FROM parts)"""


def _typed_field(i: int, name: str) -> str:
    if name in CATEGORICAL_FEATURES or name == LABEL:
        return f"f[{i + 1}] AS {q(name)}"
    return f"CAST(f[{i + 1}] AS DOUBLE) AS {q(name)}"


TYPED = ("typed AS (SELECT line_id, "
         + ", ".join(_typed_field(i, n) for i, n in enumerate(LINE_FIELDS))
         + " FROM classified WHERE reason IS NULL)")

INGEST_CONN_LINES = f"WITH {CLASSIFIED}, {TYPED} SELECT * FROM typed"

REJECT_CONN_LINES = (f"WITH {CLASSIFIED} SELECT line_id, file_name, line_no, line, reason "
                     "FROM classified WHERE reason IS NOT NULL")

LINE_QUALITY_BY_FILE = f"""
WITH {CLASSIFIED}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
       count(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number
FROM classified GROUP BY file_name
"""

RAW_LABELS = (f"raw AS (SELECT line_id, string_split(regexp_replace(line, "
              f"'^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), ',')[-1] AS label FROM conn_lines)")

RAW_LINE_LABELS = f"WITH {RAW_LABELS} SELECT line_id, label FROM raw"

RAW_LABEL_RANKING = f"""
WITH {RAW_LABELS}, c AS (SELECT label, count(*) AS n FROM raw GROUP BY label)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label ASC) AS INTEGER) AS rank FROM c
"""

_XS = [f"x{j}" for j in range(len(NUMERIC_FEATURES))]
_SPLIT = (f"split AS (SELECT *, CASE WHEN label = 'normal.' THEN 1.0 ELSE 0.0 END AS target, "
          f"{unit_hash('line_id', 'split:42:')} < 0.7 AS is_train FROM typed)")
_TRAIN = ("train AS (SELECT 2.0 * target - 1.0 AS s, "
          + ", ".join(f"{q(c)} AS x{j}" for j, c in enumerate(NUMERIC_FEATURES))
          + " FROM split WHERE is_train)")
_MARGIN = " + ".join(f"t.{q(c)} * w.w_{j}" for j, c in enumerate(NUMERIC_FEATURES))

LINEAR_SVM_JOB = f"""
WITH {CLASSIFIED}, {TYPED}, {_SPLIT}, {_TRAIN}, {svm_steps('train', _XS)},
scored AS (SELECT t.is_train, t.target, CASE WHEN {_MARGIN} > 0 THEN 1.0 ELSE 0.0 END AS prediction
           FROM split t, w10 w)
SELECT count(*) FILTER (WHERE is_train) AS n_train,
       count(*) FILTER (WHERE NOT is_train) AS n_test,
       count(*) FILTER (WHERE NOT is_train AND prediction = target) AS n_correct,
       100.0 * count(*) FILTER (WHERE NOT is_train AND prediction = target)
         / nullif(count(*) FILTER (WHERE NOT is_train), 0) AS accuracy_pct
FROM scored
"""
