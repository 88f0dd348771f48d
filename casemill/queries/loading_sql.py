"""DuckDB reference SQL for the loading queries. Files are parsed cell by cell here, not record by record."""

from casemill.functions.headers import standard_name_of
from casemill.queries.cleaning_sql import strip_sql, title_case_sql
from casemill.schema import CASE_COLUMNS

# A file is well formed if concatenating its cells, each with its trailing comma or newline, reproduces the text.
SPLIT_FILES = r"""
    SELECT file_id, workbook, sheet, pieces, array_to_string(pieces, '') = text AS well_formed
    FROM (
        SELECT *, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS text,
               regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n]*)(,|\r?\n)') AS pieces
        FROM sheet_files)
"""

READ_SHEET_FILES = rf"""
    WITH pieces AS (
        SELECT file_id, workbook, sheet, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM ({SPLIT_FILES}) WHERE well_formed
    ), cells AS (
        SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS written,
               count(*) FILTER (piece[-1] <> ',') OVER (
                   PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line,
               nullif(CASE WHEN written[1] = '"' THEN replace(written[2:-2], '""', '"') ELSE written END, '') AS cell
        FROM pieces
    )
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS row_no, workbook, sheet,
           list(cell ORDER BY place) AS cells
    FROM cells
    GROUP BY file_id, workbook, sheet, line
    HAVING count(*) > 1 OR max(written) <> ''
"""

SHEET_INVENTORY = f"""
    WITH widths AS (
        SELECT file_id, len(cells) AS width, first(len(cells)) OVER (PARTITION BY file_id ORDER BY row_no) AS expected
        FROM ({READ_SHEET_FILES})
    ), shapes AS (
        SELECT file_id, max(expected) AS column_count, count(*) - 1 AS row_count,
               count(*) FILTER (width < expected) AS short_rows, count(*) FILTER (width > expected) AS long_rows
        FROM widths GROUP BY file_id
    )
    SELECT file_id, workbook, sheet,
           CASE WHEN NOT well_formed THEN 'broken' WHEN row_count IS NULL THEN 'empty'
                WHEN sheet = 'Unresolved' THEN 'excluded' ELSE 'loaded' END AS state,
           column_count, row_count, short_rows, long_rows
    FROM ({SPLIT_FILES}) LEFT JOIN shapes USING (file_id)
"""

NORMALIZE_HEADERS = f"""
    WITH headers AS (
        SELECT file_id, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS header
        FROM ({READ_SHEET_FILES}) WHERE row_no = 0
    ), named AS (
        SELECT *, {strip_sql("header")} AS bare, split_part(bare, ' ', 1) AS word,
               lower(word) || replace({title_case_sql("bare[length(word) + 1:]")}, ' ', '') AS camel,
               CASE camel WHEN 'tat' THEN 'turnaroundTime' WHEN 'dob' THEN 'dateOfBirth' ELSE nullif(camel, '') END
                   AS column_name
        FROM headers
    )
    SELECT file_id, column_no, header, column_name,
           column_name IS NOT NULL AND column_no > min(column_no) OVER (PARTITION BY file_id, column_name) AS clash
    FROM named
"""

EXPECTED_NAMES = sorted(map(standard_name_of, CASE_COLUMNS))

CHECK_SHEET_COLUMNS = f"""
    SELECT file_id, list_filter({EXPECTED_NAMES}, lambda n: NOT list_contains(names, n)) AS missing_columns,
           list_sort(list_filter(names, lambda n: NOT list_contains({EXPECTED_NAMES}, n))) AS unknown_columns,
           list_has_all(names, ['logDate', 'resolutionDate', 'turnaroundTime']) AS can_repair_turnaround
    FROM (SELECT file_id, list_distinct(list(column_name)) AS names FROM ({NORMALIZE_HEADERS}) GROUP BY file_id)
"""

_COLUMN_POSITIONS = (
    f"min(column_no) FILTER (column_name = '{standard_name_of(name)}') AS {name}"
    for name in CASE_COLUMNS
)

MERGE_SHEETS = f"""
    SELECT file_id, row_no, {", ".join(f"cells[places.{name}] AS {name}" for name in CASE_COLUMNS)}
    FROM ({READ_SHEET_FILES})
    JOIN (SELECT file_id, {", ".join(_COLUMN_POSITIONS)} FROM ({NORMALIZE_HEADERS}) GROUP BY file_id) AS places USING (file_id)
    WHERE row_no > 0 AND sheet <> 'Unresolved'
"""

UNLOADED_CELLS = f"""
    SELECT column_name,
           CASE WHEN column_name IS NULL THEN 'missing' WHEN column_name NOT IN {EXPECTED_NAMES} THEN 'unknown'
                WHEN clash THEN 'clashing' END AS cause,
           count(DISTINCT file_id) AS file_count, count(*) AS cell_count
    FROM (
        SELECT file_id, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
        FROM ({READ_SHEET_FILES}) WHERE row_no > 0 AND sheet <> 'Unresolved')
    LEFT JOIN ({NORMALIZE_HEADERS}) USING (file_id, column_no)
    WHERE cell IS NOT NULL AND cause IS NOT NULL
    GROUP BY ALL
"""

WRITE_STAGING_TABLE = """
    SELECT unnest(CASE WHEN sheet = 'Unresolved' THEN [2, 3] ELSE [1, 2, 3, 4] END) AS write_no, sheet,
           count(*) AS row_count, coalesce(sum(length(details_of_complaint)), 0)::BIGINT AS detail_characters
    FROM case_rows GROUP BY sheet
"""
