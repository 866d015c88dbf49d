"""DuckDB SQL queries for CSV ingestion."""

from tracegrade.exams import COLUMN_TO_HEADER, NUMERIC_COLUMNS, TEXT_COLUMNS
from tracegrade.plans.common_sql import (
    EXAMS,
    WHITESPACE_PATTERN,
    expand_template,
    strip,
    to_number,
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_SPLIT_LINES_CTE = f"""
numbered AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header
    FROM export_lines WHERE line_text <> ''
), bare AS (
    SELECT *, if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS body FROM numbered
), split AS (
    SELECT line_id, file_id, is_header,
           list_transform(regexp_extract_all(',' || body, ',{_CSV_FIELD_PATTERN}', 1),
                          lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM bare WHERE regexp_full_match(body, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
), headers AS (
    SELECT file_id, fields AS header FROM split WHERE is_header
), records AS (
    SELECT * FROM split JOIN headers USING (file_id) WHERE NOT is_header AND len(fields) <= len(header)
)"""

_FIELD_PROJECTIONS = ", ".join(
    f"nullif(nullif(fields[list_position(header, '{header}')], ''), 'NA') AS {name}"
    for name, header in COLUMN_TO_HEADER.items()
)

CSV_RECORDS = f"""
WITH {_SPLIT_LINES_CTE}
SELECT line_id, file_id, {expand_template("@", TEXT_COLUMNS)}, {expand_template(to_number("@") + " AS @", NUMERIC_COLUMNS)}
FROM (SELECT line_id, file_id, {_FIELD_PROJECTIONS} FROM records)
"""

_HEADER_NAME_EXPR = "if(h = '', 'Unnamed: ' || (i - 1), h)"

CLEAN_HEADERS = f"""
WITH RECURSIVE {_SPLIT_LINES_CTE}, wanted AS (
    SELECT *, list_transform(header, lambda h, i: lower(regexp_replace(
        regexp_replace({strip(_HEADER_NAME_EXPR)}, '({WHITESPACE_PATTERN}|[-/])+', '_', 'g'), '[^A-Za-z0-9_]', '', 'g'))) AS bases
    FROM headers
), naming AS (
    SELECT file_id, header, bases, []::VARCHAR[] AS given FROM wanted
    UNION ALL
    SELECT file_id, header, bases, list_append(given, list_filter(
        list_transform(range(1, len(given) + 2), lambda i: bases[len(given) + 1] || if(i = 1, '', '_' || i)),
        lambda name: NOT list_contains(given, name))[1])
    FROM naming WHERE len(given) < len(header)
)
SELECT file_id, len(given)::INT AS col_no, header[len(given)] AS raw_header, given[-1] AS clean_name
FROM naming WHERE len(given) > 0
"""

FILE_TARGETS = f"""
WITH {_SPLIT_LINES_CTE}, fields AS (
    SELECT file_id, unnest(header) AS name, generate_subscripts(header, 1) AS col_no, len(header) AS width,
           ['nsp', 'fetal_health', 'class', 'label', 'target'] AS candidates
    FROM headers
), varied AS (
    SELECT file_id FROM records WHERE fields[len(header)] NOT IN ('', 'NA')
    GROUP BY file_id HAVING count(DISTINCT fields[len(header)]) > 5
), offers AS (
    SELECT file_id, 'exact' AS found_by, col_no, name, [1, list_position(candidates, name), col_no] AS precedence
    FROM fields WHERE list_contains(candidates, name)
    UNION ALL
    SELECT file_id, 'any_case', col_no, name, [2, list_position(candidates, lower(name)), -col_no]
    FROM fields WHERE list_contains(candidates, lower(name))
    UNION ALL
    SELECT file_id, 'last_column', col_no, name, [3] FROM fields ANTI JOIN varied USING (file_id) WHERE col_no = width
    UNION ALL
    SELECT file_id, 'none', NULL, NULL, [4] FROM headers
)
SELECT file_id, found_by, col_no::INT AS col_no, name AS target_header
FROM offers QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY precedence) = 1
"""

EXPORTED_EXAMS = f"SELECT * FROM {EXAMS}"
