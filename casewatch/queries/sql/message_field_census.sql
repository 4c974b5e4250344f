WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY event_name) AS total
    FROM (SELECT seq, doc,
                 if(json_type(doc, '/@event_name') = 'VARCHAR', doc ->> '/@event_name', '')
                     AS event_name
          FROM messages WHERE kind <> 'unreadable')
),
fields AS (
    SELECT seq, event_name, total, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS type
    FROM events
)
SELECT event_name, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END
                AS json_type,
       count(*) AS messages, count(*) / any_value(total) AS share, min(seq) AS first_seq
FROM fields
GROUP BY 1, 2, 3
