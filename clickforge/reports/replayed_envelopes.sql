-- Message keys delivered more than once, and whether all deliveries are identical.
SELECT namespace, hub, partition, sequence_number, count(*) AS n_rows,
       count(DISTINCT (namespace, hub, partition, "offset", sequence_number, enqueued_time, partition_key, body)) = 1 AS same_content
FROM tracker_messages GROUP BY ALL HAVING count(*) > 1
