"""DuckDB reference SQL for the event log queries."""

from feedtrace.queries.shared_sql import normalize_type_sql

# Nodes are represented as lists: [namespace, dataset] for datasets and [namespace, dataset, field] for columns.
_EVENT_LOG_CTES = """
completed AS (SELECT * FROM lineage_events WHERE event_type = 'COMPLETE'),
read_sets AS (
    SELECT *, [d.namespace, d.name] AS node FROM (SELECT event_id, unnest(inputs) AS d FROM completed)
    WHERE list_count(node) = 2),
written AS (
    SELECT *, [d.namespace, d.name] AS node
    FROM (SELECT event_id, event_time, job_name, unnest(outputs) AS d, generate_subscripts(outputs, 1) AS place
          FROM completed)
    WHERE list_count(node) = 2),
datasets AS (SELECT node FROM read_sets UNION SELECT node FROM written),
links AS (SELECT DISTINCT r.node AS src, w.node AS dst FROM read_sets r JOIN written w USING (event_id)),
statements AS (
    SELECT event_id, event_time, [i.namespace, i.name, i.field] AS src, list_append(node, entry.field) AS dst,
           coalesce(entry.transformation_type, 'UNKNOWN') AS kind
    FROM (SELECT *, unnest(entry.input_fields) AS i
          FROM (SELECT event_id, event_time, node, unnest(d.column_lineage) AS entry FROM written))
    WHERE list_count(src || dst) = 6),
edges AS (SELECT src, dst, bool_or(kind = 'IDENTITY') AS is_copy FROM statements GROUP BY ALL),
versions AS (
    SELECT node, event_id, event_time, job_name, d.fields AS fields FROM written WHERE d.fields IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node, event_id ORDER BY place DESC) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY event_time, event_id) AS version_no,
           count(*) OVER (PARTITION BY node) AS version_count, min(event_time) OVER (PARTITION BY node) AS first_seen
    FROM versions),
version_fields AS (
    SELECT node, version_no, version_count, f.name AS field, f.type AS type, f.description AS description
    FROM (SELECT node, version_no, version_count, unnest(fields) AS f, generate_subscripts(fields, 1) AS place
          FROM numbered)
    WHERE f.name IS NOT NULL QUALIFY place = max(place) OVER (PARTITION BY node, version_no, f.name)),
current_columns AS (
    SELECT list_append(node, field) AS node, type, description FROM version_fields WHERE version_no = version_count)"""

_REACHABILITY_CTES = f"""{_EVENT_LOG_CTES},
reach(source, node, hops) USING KEY (source, node) AS (
    SELECT src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.source, l.dst, r.hops + 1 FROM reach r JOIN links l ON l.src = r.node
    ANTI JOIN recurring.reach seen ON seen.source = r.source AND seen.node = l.dst),
mutual AS (SELECT a.source, a.node FROM reach a JOIN reach b ON a.source = b.node AND a.node = b.source)"""

_DATASET_PROJECTION = "node[1] AS namespace, node[2] AS dataset"
_COLUMN_PROJECTION = f"{_DATASET_PROJECTION}, node[3] AS field"
_EDGE_PROJECTION = """src[1] AS in_namespace, src[2] AS in_dataset, src[3] AS in_field,
       dst[1] AS out_namespace, dst[2] AS out_dataset, dst[3] AS out_field"""

COLUMN_EDGE_HISTORY = f"""
WITH {_EVENT_LOG_CTES}
SELECT {_EDGE_PROJECTION}, kind AS transformation_type, count(DISTINCT event_id) AS event_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM statements GROUP BY ALL
"""

DATASET_EDGE_HISTORY = f"""
WITH {_EVENT_LOG_CTES}
SELECT r.node[1] AS in_namespace, r.node[2] AS in_dataset, w.node[1] AS out_namespace, w.node[2] AS out_dataset,
       count(DISTINCT event_id) AS event_count, list_sort(list(DISTINCT job_name)) AS job_names,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM read_sets r JOIN written w USING (event_id) GROUP BY ALL
"""

DATASET_CATALOG = f"""
WITH {_EVENT_LOG_CTES}
SELECT {_DATASET_PROJECTION}, event_id, event_time, job_name, first_seen, fields FROM numbered WHERE version_no = version_count
"""

DANGLING_INPUTS = f"""
WITH {_EVENT_LOG_CTES},
declared AS (SELECT DISTINCT list_append(node, f.name) AS node FROM (SELECT node, unnest(d.fields) AS f FROM written))
SELECT {_COLUMN_PROJECTION}, if(node[1:2] IN (SELECT node FROM written), 'unknown_field', 'unknown_dataset') AS problem,
       dependent_columns
FROM (SELECT src AS node, count(*) AS dependent_columns FROM edges GROUP BY ALL) ANTI JOIN declared USING (node)
"""

SCHEMA_CHANGES = f"""
WITH {_EVENT_LOG_CTES},
olds AS (SELECT node, version_no + 1 AS version_no, field, type AS old_type, true AS was_there FROM version_fields),
news AS (SELECT node, version_no, field, type AS new_type, true AS is_there FROM version_fields)
SELECT {_DATASET_PROJECTION}, event_id, field, event_time,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'dropped' ELSE 'retyped' END AS change_kind,
       old_type, new_type
FROM olds FULL JOIN news USING (node, version_no, field) JOIN numbered USING (node, version_no)
WHERE version_no > 1 AND (change_kind <> 'retyped' OR old_type IS DISTINCT FROM new_type)
"""

IDENTITY_TYPE_CONFLICTS = f"""
WITH {_EVENT_LOG_CTES},
known AS (SELECT node, {normalize_type_sql("type")} AS normal FROM current_columns WHERE normal NOT LIKE 'UNKNOWN%'),
copies AS MATERIALIZED (SELECT src, dst, normal AS in_type FROM edges JOIN known ON node = src WHERE is_copy)
SELECT {_EDGE_PROJECTION}, in_type, normal AS out_type
FROM copies JOIN known ON node = dst WHERE in_type <> normal
"""

COLUMN_ORIGINS = f"""
WITH RECURSIVE {_EVENT_LOG_CTES},
origins AS (SELECT src AS origin FROM edges EXCEPT SELECT dst FROM edges),
reach(origin, node, hops) USING KEY (origin, node) AS (
    SELECT origin, origin, 0 FROM origins
    UNION ALL
    SELECT DISTINCT r.origin, e.dst, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.node
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.node = e.dst),
copied(origin, node, unmodified) AS (
    SELECT origin, origin, true FROM origins
    UNION
    SELECT origin, dst, true FROM copied JOIN edges ON src = node AND is_copy)
SELECT {_COLUMN_PROJECTION}, origin[1] AS origin_namespace, origin[2] AS origin_dataset, origin[3] AS origin_field, hops,
       coalesce(unmodified, false) AS unmodified
FROM reach LEFT JOIN copied USING (origin, node) WHERE hops > 0
"""

INHERITED_DESCRIPTIONS = f"""
WITH RECURSIVE {_EVENT_LOG_CTES},
reach(source, node, description, hops) USING KEY (source, node) AS (
    SELECT node, node, description, 0 FROM current_columns WHERE description NOT IN ('', 'No description available')
    UNION ALL
    SELECT DISTINCT r.source, e.dst, r.description, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.node AND is_copy
    ANTI JOIN recurring.reach seen ON seen.source = r.source AND seen.node = e.dst)
SELECT {_COLUMN_PROJECTION}, description, source[1] AS source_namespace, source[2] AS source_dataset, source[3] AS source_field,
       hops
FROM reach QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, source) = 1 AND hops > 0
"""

UNUSED_COLUMNS = f"""
WITH RECURSIVE {_EVENT_LOG_CTES},
used(node) AS (
    SELECT src FROM edges WHERE dst[2] = 'output-extract' UNION SELECT src FROM edges JOIN used ON dst = node)
SELECT {_COLUMN_PROJECTION}, node IN (SELECT src FROM edges) AS has_consumers
FROM current_columns ANTI JOIN used USING (node) WHERE node[2] <> 'output-extract'
"""

DATASET_IMPACT = f"""
WITH RECURSIVE {_REACHABILITY_CTES}
SELECT d.node[1] AS namespace, d.node[2] AS dataset, count(r.node) AS downstream_datasets,
       count(DISTINCT nullif(r.node[1], d.node[1])) AS other_namespaces, coalesce(max(hops), 0) AS max_hops
FROM datasets d LEFT JOIN reach r ON r.source = d.node AND r.node <> d.node GROUP BY d.node
"""

BUILD_ORDER = f"""
WITH RECURSIVE {_REACHABILITY_CTES},
behind_cycle AS (SELECT DISTINCT node FROM reach WHERE source IN (SELECT source FROM mutual WHERE source <> node)),
walks(node, length) AS (
    SELECT node, 0 FROM datasets ANTI JOIN behind_cycle USING (node)
    UNION
    SELECT dst, length + 1 FROM walks JOIN links ON src = walks.node AND src <> dst
    ANTI JOIN behind_cycle b ON b.node = dst)
SELECT {_DATASET_PROJECTION}, max(length) AS build_level, build_level IS NULL AS blocked
FROM datasets LEFT JOIN walks USING (node) GROUP BY node
"""

COMPONENTS = f"""
WITH RECURSIVE {_EVENT_LOG_CTES},
neighbours AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM datasets
    UNION ALL
    SELECT n.dst, min(l.label) FROM labels l JOIN neighbours n ON n.src = l.node
    JOIN recurring.labels held ON held.node = n.dst AND l.label < held.label GROUP BY n.dst)
SELECT {_DATASET_PROJECTION}, label[1] AS component_namespace, label[2] AS component_dataset,
       count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

CYCLES = f"""
WITH RECURSIVE {_REACHABILITY_CTES}
SELECT {_DATASET_PROJECTION}, min(source)[1] AS loop_namespace, min(source)[2] AS loop_dataset, count(*) AS loop_size,
       node IN (SELECT src FROM links WHERE src = dst) AS feeds_itself
FROM mutual GROUP BY node
"""

STALE_DATASETS = f"""
WITH RECURSIVE {_REACHABILITY_CTES},
built AS (SELECT node, max(event_time) AS built_at FROM written GROUP BY node)
SELECT own.node[1] AS namespace, own.node[2] AS dataset, own.built_at,
       cause.node[1] AS cause_namespace, cause.node[2] AS cause_dataset, cause.built_at AS cause_built_at
FROM reach JOIN built own ON own.node = reach.node JOIN built cause ON cause.node = reach.source
WHERE cause.built_at > own.built_at
QUALIFY row_number() OVER (PARTITION BY own.node ORDER BY cause.built_at DESC, cause.node) = 1
"""

JOB_RUNS = """
WITH events AS (
    SELECT DISTINCT job_namespace, job_name, run_id, event_id, event_type, event_time FROM lineage_events
    WHERE run_id IS NOT NULL),
closings AS (
    SELECT * FROM events WHERE event_type IN ('COMPLETE', 'FAIL', 'ABORT')
    QUALIFY row_number() OVER (
        PARTITION BY job_namespace, job_name, run_id ORDER BY event_time DESC, event_id DESC) = 1),
runs AS (
    SELECT job_namespace, job_name, run_id, min(event_time) FILTER (event_type = 'START') AS started_at,
           max(event_time) AS last_heard, count(*) AS event_count
    FROM events GROUP BY ALL)
SELECT job_namespace, job_name, run_id, coalesce(event_type, if(started_at IS NULL, 'UNKNOWN', 'RUNNING')) AS state,
       started_at, event_time AS ended_at,
       floor((epoch_us(event_time) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms, event_count,
       row_number() OVER (PARTITION BY job_namespace, job_name ORDER BY last_heard DESC, run_id DESC) = 1 AS is_latest
FROM runs LEFT JOIN closings USING (job_namespace, job_name, run_id)
"""

EDGE_VALIDITY = f"""
WITH {_EVENT_LOG_CTES},
stated_versions AS (
    SELECT node, event_id, event_time, d.column_lineage AS lineage FROM written WHERE lineage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node, event_id ORDER BY place DESC) = 1),
ordered AS (SELECT *, row_number() OVER (PARTITION BY node ORDER BY event_time, event_id) AS n FROM stated_versions),
held AS (
    SELECT DISTINCT node, n, event_id, event_time,
           [i.namespace, i.name, i.field, entry.field, coalesce(entry.transformation_type, 'UNKNOWN')] AS edge
    FROM (SELECT *, unnest(entry.input_fields) AS i
          FROM (SELECT * EXCLUDE (lineage), unnest(lineage) AS entry FROM ordered))
    WHERE list_count(edge) = 5),
starts AS (SELECT a.* FROM held a ANTI JOIN held b ON a.node = b.node AND a.edge = b.edge AND a.n = b.n + 1),
lapses AS (
    SELECT * FROM (SELECT DISTINCT node, edge FROM held) JOIN (SELECT * EXCLUDE (lineage) FROM ordered) USING (node)
    ANTI JOIN held USING (node, edge, n))
SELECT s.edge[1] AS in_namespace, s.edge[2] AS in_dataset, s.edge[3] AS in_field, s.node[1] AS out_namespace,
       s.node[2] AS out_dataset, s.edge[4] AS out_field, s.edge[5] AS transformation_type,
       s.event_id AS from_event_id, s.event_time AS valid_from, arg_min(l.event_id, l.n) AS to_event_id,
       min(l.event_time) AS valid_to
FROM starts s LEFT JOIN lapses l ON s.node = l.node AND s.edge = l.edge AND s.n < l.n GROUP BY ALL
"""
