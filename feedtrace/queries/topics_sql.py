"""DuckDB reference SQL for the topic replay query."""

REPLAYED_MESSAGES = "SELECT DISTINCT * EXCLUDE (topic) FROM topic_messages WHERE topic = 'ledger-postings'"
