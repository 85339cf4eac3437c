-- Distinct messages of hub 'wallet-app', partition '0', read from the start (offset -1).
SELECT namespace, hub, partition, sequence_number,
       CASE WHEN regexp_full_match("offset", '[+-]?[0-9]+') THEN TRY_CAST("offset" AS BIGINT) END AS "offset",
       enqueued_time, partition_key, body
FROM (SELECT DISTINCT ON (namespace, hub, partition, sequence_number) * FROM tracker_messages
      WHERE hub = 'wallet-app' AND partition = '0')
