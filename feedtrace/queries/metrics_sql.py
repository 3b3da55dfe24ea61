"""DuckDB reference SQL for the metric sample queries."""

_SERIES_KEY = "metric, cluster, instance, job, name, topic"
_IS_TRAFFIC = (
    "topic <> '' AND name IN ('MessagesInPerSec', 'BytesInPerSec', 'BytesOutPerSec')"
)
_IS_COUNTER = "metric = 'kafka_server_BrokerTopicMetrics_Count'"

_SAMPLE_CTES = f"""
labelled AS (
    SELECT * REPLACE (coalesce(cluster, '') AS cluster, coalesce(name, '') AS name, coalesce(topic, '') AS topic)
    FROM metric_samples),
finite AS (SELECT * FROM labelled WHERE isfinite(value)),
samples AS (
    SELECT * FROM finite QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, ts ORDER BY sample_id DESC) = 1),
live AS (
    SELECT * FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS eval_time FROM samples)
    WHERE ts <= eval_time AND ts > eval_time - INTERVAL 5 MINUTE
    QUALIFY ts = max(ts) OVER (PARTITION BY {_SERIES_KEY}, eval_time)),
counters AS (SELECT * FROM live WHERE {_IS_COUNTER})"""

INSTANT_VECTOR = f"""
WITH {_SAMPLE_CTES}
SELECT {_SERIES_KEY}, max(ts) AS ts, arg_max(value, ts) AS value
FROM samples WHERE ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 5 MINUTE GROUP BY ALL
"""

SERIES_SPANS = f"""
WITH {_SAMPLE_CTES}
SELECT {_SERIES_KEY}, count(*) AS sample_count, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(value, ts) AS last_value
FROM samples WHERE regexp_full_match(metric, 'kafka_server_BrokerTopicMetrics_.*|kafka_controller_.*') GROUP BY ALL
"""

BROKER_HEALTH = f"""
WITH {_SAMPLE_CTES}
SELECT eval_time, nullif(count(DISTINCT cluster) FILTER ({_IS_COUNTER}), 0) AS active_clusters,
       nullif(count(*) FILTER (metric = 'up' AND job = 'kafka-brokers-jmx' AND value = 1), 0) AS brokers_online,
       nullif(count(DISTINCT instance) FILTER (is_replicas AND value = 0), 0) AS healthy_instances,
       sum(value) FILTER (is_replicas) AS offline_replicas
FROM (SELECT *, metric = 'kafka_server_ReplicaManager_Value' AND name = 'OfflineReplicaCount' AS is_replicas FROM live)
GROUP BY ALL
"""

TOPIC_TRAFFIC = f"""
WITH {_SAMPLE_CTES}
SELECT eval_time, topic, sum(value) FILTER (name = 'MessagesInPerSec') AS messages_in,
       sum(value) FILTER (name = 'BytesInPerSec') AS bytes_in, sum(value) FILTER (name = 'BytesOutPerSec') AS bytes_out
FROM counters WHERE {_IS_TRAFFIC} GROUP BY ALL
"""

TOPIC_COUNT = f"""
WITH {_SAMPLE_CTES}
SELECT eval_time, count(DISTINCT topic) - 1 AS panel_count, count(DISTINCT nullif(topic, '')) AS labelled_topics
FROM live WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total' GROUP BY ALL
"""

SERIES_PER_TOPIC = f"WITH {_SAMPLE_CTES} SELECT eval_time, topic, count(*) AS series_count FROM counters GROUP BY ALL"

TOPIC_MESSAGE_TOTAL = f"""
WITH {_SAMPLE_CTES}
SELECT eval_time, sum(value) AS total_messages, count(*) AS series_count
FROM counters WHERE name = 'MessagesInPerSec' AND topic = 'ledger-postings' GROUP BY ALL
"""

TOPICS_BY_MESSAGES = f"""
WITH {_SAMPLE_CTES}
SELECT *, (row_number() OVER (PARTITION BY eval_time ORDER BY messages, topic))::INT AS sort_position
FROM (SELECT eval_time, topic, sum(value) AS messages FROM counters WHERE name = 'MessagesInPerSec' GROUP BY ALL)
"""

PRODUCE_REQUESTS = f"""
WITH {_SAMPLE_CTES}
SELECT eval_time, instance, sum(value) AS requests FROM counters WHERE name = 'TotalProduceRequestsPerSec' GROUP BY ALL
"""

TOPIC_RATES = f"""
WITH {_SAMPLE_CTES},
steps AS (
    SELECT *, lag(ts) OVER series AS earlier_ts, lag(value) OVER series AS earlier
    FROM samples WHERE {_IS_COUNTER} AND {_IS_TRAFFIC} WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY ts))
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, topic, name,
       sum(if(value < earlier, value, value - earlier)) AS increase, increase / 300 AS per_second
FROM steps WHERE ts < earlier_ts + INTERVAL 5 MINUTE GROUP BY window_start, topic, name
"""

OUTAGES = f"""
WITH {_SAMPLE_CTES},
states AS (
    SELECT *, min(ts) FILTER (value <> 0) OVER (PARTITION BY {_SERIES_KEY} ORDER BY ts DESC) AS recovered_at
    FROM samples WHERE metric = 'up')
SELECT cluster, instance, job, min(ts) AS started_at, max(ts) AS last_down_at, recovered_at, count(*) AS down_samples
FROM states WHERE value = 0 GROUP BY {_SERIES_KEY}, recovered_at
"""

_ON_TIME_CTES = f"""{_SAMPLE_CTES},
on_time AS (
    SELECT *, date_trunc('minute', ts) AS window_start FROM finite
    WHERE {_IS_COUNTER} AND ({_IS_TRAFFIC} OR name = 'TotalProduceRequestsPerSec')
      AND received_at <= ts + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, window_start ORDER BY ts DESC, sample_id DESC) = 1),
panel AS (
    SELECT window_start, name, if(name = 'TotalProduceRequestsPerSec', instance, topic) AS group_label,
           sum(value) AS total, count(*) AS series_count
    FROM on_time GROUP BY ALL)"""

TRAFFIC_PANEL = f"WITH {_ON_TIME_CTES} SELECT * FROM panel"

CLOSED_TRAFFIC_PANEL = f"""
WITH {_ON_TIME_CTES}
SELECT * FROM panel WHERE window_start + INTERVAL 11 MINUTE <= (SELECT max(ts) FROM on_time)
"""

LATEST_SAMPLES = f"""
WITH {_SAMPLE_CTES}
SELECT *, ts > max(ts) OVER () - INTERVAL 5 MINUTE AS is_live
FROM (SELECT {_SERIES_KEY}, max(ts) AS ts, arg_max(value, ts) AS value FROM samples GROUP BY ALL)
"""

LATE_SAMPLES = """
SELECT date_trunc('minute', ts) AS window_start, coalesce(cluster, '') AS cluster,
       count(*) FILTER (delay <= 600000000) AS on_time_samples, count(*) FILTER (delay > 600000000) AS late_samples,
       floor(max(delay) / 1000)::BIGINT AS max_delay_ms
FROM (SELECT DISTINCT sample_id, ts, cluster, epoch_us(received_at) - epoch_us(ts) AS delay FROM metric_samples)
GROUP BY ALL
"""

# Exact baselines for the two approximate count queries.
EXACT_SERIES_CARDINALITY = f"""
WITH {_SAMPLE_CTES}
SELECT cluster, metric, count(DISTINCT ({_SERIES_KEY})) AS approx_series,
       count(DISTINCT nullif(topic, '')) AS approx_topics, count(DISTINCT instance) AS approx_instances,
       max(ts) AS last_ts
FROM labelled GROUP BY ALL
"""

EXACT_ACTIVE_COUNTS = f"""
WITH {_SAMPLE_CTES}
SELECT date_trunc('minute', ts) AS window_start, count(DISTINCT cluster) AS approx_clusters,
       count(DISTINCT nullif(topic, '')) AS approx_topics, count(DISTINCT ({_SERIES_KEY})) AS approx_series
FROM finite WHERE {_IS_COUNTER} GROUP BY ALL
"""
