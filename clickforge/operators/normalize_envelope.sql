-- One row per distinct message: integer offset, enqueue epoch seconds, raw and decoded body.
SELECT namespace, hub, partition, sequence_number,
       CASE WHEN regexp_full_match("offset", '[+-]?[0-9]+') THEN TRY_CAST("offset" AS BIGINT) END AS "offset",
       enqueued_time, CAST(floor(epoch_us(enqueued_time) / 1e6) AS BIGINT) AS enqueued_epoch_s,
       body, try(decode(body)) AS body_text, CAST(octet_length(body) AS INT) AS body_bytes
FROM (SELECT DISTINCT ON (namespace, hub, partition, sequence_number) * FROM tracker_messages)
