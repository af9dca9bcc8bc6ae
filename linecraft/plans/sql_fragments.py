"""DuckDB expressions that restate the line rules, for the reference SQL.

The reference SQL constants in the plan modules state what each job returns
in plain SQL over the Parquet tables (registered as views under their table
names); the tests compare every Spark job with its SQL. These fragments are
the shared vocabulary: ``c`` is always a line with one trailing CR removed.
"""

# One trailing carriage return removed (RE2: '$' is the end of the text).
CLEAN = r"regexp_replace(line, '\r$', '')"

# Comma fields of ``c``: trailing empty fields dropped; a line of only commas
# has none; an empty line has the single empty field. DuckDB lists are 1-based.
FIELDS = (
    "CASE WHEN c <> '' AND rtrim(c, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(c, ','), ',') END"
)

# Space tokens of ``c``: trailing spaces dropped; empty tokens kept; a
# non-empty all-space line has none.
TOKENS = (
    "CASE WHEN c <> '' AND rtrim(c, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(c, ' '), ' ') END"
)

# Java's Character.isWhitespace, spelled out: ASCII separators and the
# Unicode space, line and paragraph separators except the no-break spaces
# U+00A0, U+2007 and U+202F.
BLANK = (
    r"regexp_matches(line, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')"
)

# Order lines with their fields.
ORDER_FIELDS = f"""
SELECT line_id, file_path, c, {FIELDS} AS f
FROM (SELECT line_id, file_path, {CLEAN} AS c FROM order_lines)
"""

# Product lines with their fields.
PRODUCT_FIELDS = f"""
SELECT line_id, file_path, line, c, {FIELDS} AS f
FROM (SELECT line_id, file_path, line, {CLEAN} AS c FROM product_lines)
"""

# Per product file, the line_id of its first blank line.
FIRST_BLANK = f"""
SELECT file_path, min(line_id) AS cut FROM product_lines WHERE {BLANK} GROUP BY file_path
"""

# The product lookup: lines before each file's first blank line, id field 0,
# name field 1, the larger line_id winning for a repeated id.
LOOKUP = f"""
SELECT f[1] AS pid, arg_max(f[2], line_id) AS name
FROM ({PRODUCT_FIELDS}) p LEFT JOIN ({FIRST_BLANK}) b USING (file_path)
WHERE (b.cut IS NULL OR p.line_id < b.cut) AND len(f) >= 2
GROUP BY f[1]
"""
