-- The collector record of each distinct message: whole-second time, constants, null request metadata.
SELECT namespace, hub, partition, sequence_number,
       to_timestamp(floor(epoch_us(enqueued_time) / 1e6)) AS collector_tstamp,
       'EventHub' AS collector, '/com.snowplowanalytics.snowplow/tp2' AS path, 'UTF-8' AS encoding,
       'application/json' AS content_type,
       'iglu:com.snowplowanalytics.snowplow/CollectorPayload/thrift/1-0-0' AS payload_schema,
       CAST(NULL AS VARCHAR) AS ip_address, CAST(NULL AS VARCHAR) AS user_agent, CAST(NULL AS VARCHAR) AS referer_uri,
       CAST(NULL AS VARCHAR) AS hostname, CAST(NULL AS VARCHAR) AS network_userid, CAST(NULL AS VARCHAR) AS query_string,
       try(decode(body)) AS body_text
FROM (SELECT DISTINCT ON (namespace, hub, partition, sequence_number) * FROM tracker_messages)
