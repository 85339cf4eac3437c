-- Per hub partition: distinct messages, rows, last integer offset, last sequence number, arrival range.
SELECT namespace, hub, partition, count(DISTINCT sequence_number) AS n_messages, count(*) AS n_rows,
       max(CASE WHEN regexp_full_match("offset", '[+-]?[0-9]+') THEN TRY_CAST("offset" AS BIGINT) END) AS last_offset,
       max(sequence_number) AS last_sequence_number,
       min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued
FROM tracker_messages GROUP BY ALL
