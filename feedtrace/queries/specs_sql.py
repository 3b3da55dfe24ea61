"""DuckDB reference SQL for the queries on ``spec_rows``."""

from feedtrace.queries.shared_sql import normalize_type_sql, strip_whitespace_sql

_SPEC = f"""
spec AS (
    SELECT DISTINCT *,
           coalesce(join_condition <> '', false) AND mapping IS DISTINCT FROM 'Direct Mapping' AS is_key,
           [{strip_whitespace_sql("item")} FOR item IN string_split(join_condition, ',')] AS items,
           {normalize_type_sql("data_type")} AS normal_type
    FROM spec_rows),
named AS (SELECT * FROM spec WHERE column_name <> ''),
outputs AS (
    SELECT *, 'Account-' || rec_type || '-Staging' AS staging, rec_type || '-transpose' AS transpose,
           'intermediate-' || rec_type || '-extract' AS intermediate
    FROM named WHERE dataset = 'output-extract'),
all_rows AS (
    SELECT * FROM named
    UNION ALL
    SELECT * EXCLUDE (staging, transpose, intermediate) REPLACE (intermediate AS dataset)
    FROM outputs WHERE rec_type IS NOT NULL),
listed AS (SELECT DISTINCT namespace, dataset, column_name FROM all_rows),
present AS (SELECT DISTINCT namespace, dataset FROM all_rows),
feeds AS (
    SELECT namespace, 'Account-' || replace(dataset, '-transpose', '') || '-Staging' AS in_dataset,
           dataset AS out_dataset
    FROM present WHERE dataset LIKE '%-transpose'
    UNION
    SELECT o.namespace, coalesce(p.dataset, o.staging), o.intermediate
    FROM outputs o LEFT JOIN present p ON p.namespace = o.namespace AND p.dataset = o.transpose
    WHERE o.rec_type IS NOT NULL
    UNION
    SELECT namespace, intermediate, dataset FROM outputs WHERE rec_type IS NOT NULL),
offered AS (
    SELECT f.*, l.column_name FROM feeds f JOIN listed l ON l.namespace = f.namespace AND l.dataset = f.in_dataset),
matched AS (
    SELECT o.* FROM offered o
    JOIN listed l ON l.namespace = o.namespace AND l.dataset = o.out_dataset AND l.column_name = o.column_name
    WHERE o.out_dataset <> 'output-extract'),
key_fields AS (
    SELECT *, unnest(items) AS key_field, generate_subscripts(items, 1) AS pos
    FROM (SELECT *, ordinal = max(ordinal) OVER (PARTITION BY namespace, dataset, column_name) AS is_last
          FROM named WHERE is_key AND (dataset = 'output-extract' OR dataset LIKE '%-transpose')))"""

_EDGES = f"""{_SPEC},
copies AS (
    SELECT * FROM matched
    UNION
    SELECT f.*, c.column_name
    FROM feeds f
    JOIN (SELECT namespace, column_name FROM outputs WHERE rec_type = 9000
          UNION SELECT namespace, column_name FROM matched WHERE out_dataset LIKE 'intermediate-%') c USING (namespace)
    WHERE f.out_dataset = 'output-extract'),
edges AS (
    SELECT c.namespace, c.out_dataset, c.column_name AS out_field, 1 AS pos, c.in_dataset, c.column_name AS in_field,
           'IDENTITY' AS transformation_type, 'Transferred without modification' AS transformation_description
    FROM copies c
    ANTI JOIN key_fields k ON k.namespace = c.namespace AND k.dataset = c.out_dataset AND k.column_name = c.column_name
    UNION ALL
    SELECT k.namespace, k.dataset, k.column_name, k.pos::INT, f.in_dataset, k.key_field, 'COMPOSITE_KEY',
           'Composite key derived from ' || replace(k.join_condition, ',', ', ')
    FROM key_fields k JOIN feeds f ON f.namespace = k.namespace AND f.out_dataset = k.dataset
    WHERE k.is_last)"""

COLUMN_EDGES = f"WITH {_EDGES} SELECT * FROM edges"

LINEAGE_FACETS = f"""
WITH {_EDGES},
per_field AS (
    SELECT namespace, out_dataset, out_field, transformation_type, transformation_description,
           list(struct_pack(namespace, name := in_dataset, field := in_field) ORDER BY pos, in_dataset) AS input_fields
    FROM edges GROUP BY ALL)
SELECT namespace, out_dataset AS dataset, count(*) AS field_count, sum(len(input_fields))::BIGINT AS edge_count,
       list(struct_pack(field := out_field, transformation_type, transformation_description, input_fields)
            ORDER BY out_field) AS fields
FROM per_field GROUP BY ALL
"""

ALL_STAGE_COMPOSITE_LINEAGE = f"""
WITH {_SPEC},
takers AS (
    SELECT DISTINCT namespace, out_dataset,
           if(out_dataset LIKE 'intermediate-%', 'output-extract', out_dataset) AS key_dataset,
           regexp_replace(in_dataset, '-?[0-9]+', '%') AS candidates
    FROM feeds)
SELECT t.namespace, t.out_dataset, k.column_name AS out_field, k.pos::INT AS pos, p.dataset AS in_dataset,
       k.key_field AS in_field
FROM takers t
JOIN key_fields k ON k.namespace = t.namespace AND k.dataset = t.key_dataset AND k.is_last
JOIN present p ON p.namespace = t.namespace AND p.dataset LIKE t.candidates
"""

STAGING_MATCHED_LINEAGE = f"""
WITH {_SPEC},
found AS (
    SELECT DISTINCT o.namespace, o.column_name AS field, o.staging, o.transpose, o.intermediate,
           t.dataset IS NOT NULL AS in_transpose, p.dataset IS NOT NULL AS has_transpose
    FROM outputs o
    JOIN listed s ON s.namespace = o.namespace AND s.dataset = o.staging AND s.column_name = o.column_name
    LEFT JOIN listed t ON t.namespace = o.namespace AND t.dataset = o.transpose AND t.column_name = o.column_name
    LEFT JOIN present p ON p.namespace = o.namespace AND p.dataset = o.transpose)
SELECT namespace, intermediate AS out_dataset, field, if(in_transpose, transpose, staging) AS in_dataset,
       has_transpose AND NOT in_transpose AS is_fallback
FROM found
UNION ALL
SELECT namespace, transpose, field, staging, false FROM found WHERE in_transpose
"""

OUTPUT_EDGES_BY_REC_TYPE = f"""
WITH {_SPEC}
SELECT o.namespace, o.column_name AS field, o.intermediate AS in_dataset, min(o.ordinal) AS first_ordinal
FROM outputs o
LEFT JOIN matched m ON m.namespace = o.namespace AND m.out_dataset = o.intermediate AND m.column_name = o.column_name
ANTI JOIN outputs k ON k.namespace = o.namespace AND k.column_name = o.column_name AND k.is_key
WHERE o.rec_type = 9000 OR m.column_name IS NOT NULL
GROUP BY ALL
"""

INTERMEDIATE_SCHEMAS = f"""
WITH {_SPEC}
SELECT namespace, rec_type, 'intermediate-' || rec_type || '-extract' AS dataset, count(*) AS field_count,
       list(struct_pack(name := column_name, type := coalesce(normal_type, 'UNKNOWN (empty field)'))
            ORDER BY ordinal) AS fields
FROM spec WHERE spec.dataset = 'output-extract' AND rec_type IS NOT NULL
GROUP BY namespace, rec_type
"""

MAPPING_CLASSES = f"""
WITH {_SPEC}
SELECT namespace, dataset, ordinal, column_name,
       CASE WHEN mapping = 'Direct Mapping' THEN 'direct' WHEN is_key THEN 'composite' ELSE 'unresolved' END
           AS mapping_class,
       if(is_key, items, []) AS key_fields, list_contains(key_fields, '') AS has_empty_field,
       coalesce(mapping <> 'Direct Mapping' AND lower({strip_whitespace_sql("mapping")}) = 'direct mapping', false) AS looks_direct
FROM spec WHERE dataset = 'output-extract' OR dataset LIKE '%-transpose'
"""

TYPE_FAMILIES = f"""
WITH {_SPEC}
SELECT namespace,
       CASE WHEN t IS NULL THEN 'UNKNOWN (empty or not string)'
            WHEN t LIKE '%VARCHAR%' THEN 'VARCHAR' WHEN t LIKE '%CHAR%' THEN 'CHAR'
            WHEN t LIKE '%TIMESTAMP%' THEN 'TIMESTAMP' WHEN t LIKE '%DATE%' THEN 'DATE' WHEN t LIKE '%INT%' THEN 'INT'
            WHEN t LIKE '%DECIMAL%' OR t LIKE '%NUMERIC%' THEN 'DECIMAL'
            WHEN t LIKE '%FLOAT%' OR t LIKE '%DOUBLE%' THEN 'FLOAT' ELSE 'UNKNOWN (' || t || ')' END AS family,
       count(*) AS column_count, list_sort(list_distinct(list(t))) AS types
FROM (SELECT namespace, normal_type AS t FROM spec) GROUP BY ALL
"""

DERIVED_COLUMNS = f"""
WITH {_SPEC}
SELECT namespace, column_name, min(ordinal) AS first_ordinal, bool_or(is_key) AS is_composite
FROM outputs ANTI JOIN (SELECT * FROM named WHERE dataset <> 'output-extract') USING (namespace, column_name)
GROUP BY ALL
"""

STAGE_SCHEMA_DIFF = f"""
WITH {_SPEC},
typed AS (
    SELECT * FROM all_rows QUALIFY ordinal = max(ordinal) OVER (PARTITION BY namespace, dataset, column_name)),
ins AS (
    SELECT f.*, t.column_name, t.normal_type AS in_type, true AS is_in
    FROM feeds f JOIN typed t ON t.namespace = f.namespace AND t.dataset = f.in_dataset),
outs AS (
    SELECT f.*, t.column_name, t.normal_type AS out_type, true AS is_out
    FROM feeds f JOIN typed t ON t.namespace = f.namespace AND t.dataset = f.out_dataset)
SELECT namespace, in_dataset, out_dataset, column_name,
       CASE WHEN is_in AND is_out THEN 'common' WHEN is_in THEN 'input_only' ELSE 'output_only' END AS status,
       in_type, out_type, coalesce(in_type <> out_type, false) AS type_changed
FROM ins FULL JOIN outs USING (namespace, in_dataset, out_dataset, column_name)
WHERE out_dataset <> 'output-extract'
"""

SPEC_STAGE_SUMMARY = f"""
WITH {_EDGES},
stages AS (
    SELECT namespace, unnest(['staging', 'transpose', 'intermediate', 'output']) AS stage
    FROM (SELECT DISTINCT namespace FROM spec))
SELECT s.namespace, s.stage, count(DISTINCT r.dataset) AS dataset_count, count(r.dataset) AS field_count,
       count(*) FILTER (r.is_key) AS key_count,
       (SELECT count(*) FROM edges e
        WHERE e.namespace = s.namespace AND contains(lower(e.out_dataset), s.stage)) AS edge_count,
       CASE WHEN dataset_count = 0 THEN 'empty_stage'
            WHEN s.stage = 'output' AND count(*) FILTER (r.join_condition <> '') = 0 THEN 'no_join_conditions'
       END AS warning
FROM stages s LEFT JOIN all_rows r ON r.namespace = s.namespace AND contains(lower(r.dataset), s.stage)
GROUP BY s.namespace, s.stage
"""

COMPOSITE_KEY_AUDIT = f"""
WITH {_SPEC}
SELECT k.namespace, k.dataset, k.ordinal, k.pos::INT AS pos, k.column_name, k.key_field,
       list_sort(list_distinct(list(o.in_dataset))) AS declared_in,
       CASE WHEN k.key_field = '' THEN 'empty' WHEN count(o.in_dataset) = 0 THEN 'undeclared'
            WHEN count(o.in_dataset) = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM key_fields k
LEFT JOIN offered o ON o.namespace = k.namespace AND o.out_dataset = k.dataset AND o.column_name = k.key_field
GROUP BY k.namespace, k.dataset, k.ordinal, k.pos, k.column_name, k.key_field
"""

LINEAGE_COVERAGE = f"""
WITH {_SPEC},
direct AS (
    SELECT DISTINCT o.namespace, o.rec_type, o.column_name, s.dataset IS NOT NULL AS in_staging,
           t.dataset IS NOT NULL AS in_transpose, p.dataset IS NOT NULL AS has_transpose
    FROM outputs o
    LEFT JOIN listed s ON s.namespace = o.namespace AND s.dataset = o.staging AND s.column_name = o.column_name
    LEFT JOIN listed t ON t.namespace = o.namespace AND t.dataset = o.transpose AND t.column_name = o.column_name
    LEFT JOIN present p ON p.namespace = o.namespace AND p.dataset = o.transpose
    WHERE o.mapping = 'Direct Mapping' AND o.rec_type IS NOT NULL)
SELECT namespace, rec_type, count(*) AS direct_columns,
       count(*) FILTER (in_staging AND (in_transpose OR NOT has_transpose)) AS traced,
       count(*) FILTER (in_staging AND has_transpose AND NOT in_transpose) AS lost_in_transpose,
       count(*) FILTER (in_transpose AND NOT in_staging) AS transpose_only,
       count(*) FILTER (NOT in_transpose AND NOT in_staging) AS unmatched, traced / direct_columns AS coverage
FROM direct GROUP BY namespace, rec_type
"""

# DuckDB measures edit distance in bytes, so each character is first mapped to a single-byte code.
NEAR_MISS_COLUMNS = f"""
WITH {_SPEC},
pairs AS (
    SELECT DISTINCT o.namespace, o.rec_type, o.column_name, s.column_name AS suggestion,
           string_split(upper({strip_whitespace_sql("o.column_name")}), '') AS wanted,
           string_split(upper({strip_whitespace_sql("s.column_name")}), '') AS candidate
    FROM outputs o
    JOIN offered s ON s.namespace = o.namespace AND s.out_dataset = o.intermediate
    ANTI JOIN matched m
        ON m.namespace = o.namespace AND m.out_dataset = o.intermediate AND m.column_name = o.column_name)
SELECT namespace, rec_type, column_name, suggestion,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN wanted IF c <> ''], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN candidate IF c <> ''], ''))::INT
           AS distance
FROM (SELECT *, list_distinct(wanted || candidate) AS alphabet FROM pairs)
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY namespace, rec_type, column_name ORDER BY distance, suggestion) = 1
"""
