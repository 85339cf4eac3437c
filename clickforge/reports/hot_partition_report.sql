-- Partition and producer-key concentration per hub over distinct messages.
WITH msgs AS (SELECT DISTINCT ON (namespace, hub, partition, sequence_number) * FROM tracker_messages),
tot AS (SELECT namespace, hub, count(*) AS n, count(DISTINCT partition) AS np,
               sum(CASE WHEN partition_key IS NULL THEN 1 ELSE 0 END) AS nulls FROM msgs GROUP BY ALL),
parts AS (SELECT namespace, hub, partition, count(*) AS c FROM msgs GROUP BY ALL),
tp AS (SELECT namespace, hub, arg_min(partition, (-c, partition)) AS top_partition, max(c) AS c FROM parts GROUP BY ALL),
keys AS (SELECT namespace, hub, partition_key, count(*) AS c FROM msgs WHERE partition_key IS NOT NULL GROUP BY ALL),
tk AS (SELECT namespace, hub, arg_min(partition_key, (-c, partition_key)) AS top_key, max(c) AS c FROM keys GROUP BY ALL)
SELECT t.namespace, t.hub, t.n AS n_messages, t.np AS n_partitions, tp.top_partition,
       tp.c / t.n AS top_partition_share, tk.top_key, tk.c / t.n AS top_key_share, t.nulls / t.n AS null_key_share
FROM tot t LEFT JOIN tp USING (namespace, hub) LEFT JOIN tk USING (namespace, hub)
