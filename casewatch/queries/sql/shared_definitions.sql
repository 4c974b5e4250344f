WITH terminal(state) AS (
    VALUES ('AVSLUTTET'), ('TIL_INFOTRYGD'), ('SELVSTENDIG_AVSLUTTET'),
    ('SELVSTENDIG_TIL_INFOTRYGD')
),
payment_types(payment_type) AS (
    VALUES ('UTBETALING'), ('ANNULLERING'), ('ETTERUTBETALING'), ('REVURDERING')
),

-- Every message with its kind, and the objects nested in snapshots.
messages AS (
    SELECT *,
           timezone('Europe/Oslo', arrived_at) AS arrived_local,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN (doc ->> '/@event_name') = 'vedtaksperiode_endret' THEN 'change'
                WHEN (doc ->> '/@event_name') = 'vedtaksperiode_forkastet' THEN 'discard'
                WHEN (doc ->> '/@event_name') = 'person_avstemt' THEN 'snapshot'
                ELSE 'other' END AS kind
    FROM (SELECT *, if(json_valid(msg_value), msg_value, NULL)::JSON AS doc FROM message_log)
),
employers AS (
    SELECT seq, doc ->> '/fødselsnummer' AS person_id,
           unnest(doc -> '$.arbeidsgivere[*]') AS employer,
           generate_subscripts(doc -> '$.arbeidsgivere[*]', 1) - 1 AS employer_index
    FROM messages WHERE kind = 'snapshot'
),
elements AS (
    SELECT seq, person_id, employer_index, employer ->> '/organisasjonsnummer' AS employer_id, list,
           unnest(json_extract(employer -> ('/' || list), '$[*]')) AS element,
           generate_subscripts(json_extract(employer -> ('/' || list), '$[*]'), 1) - 1
               AS element_index
    FROM (SELECT *, unnest(['vedtaksperioder', 'forkastedeVedtaksperioder', 'utbetalinger']) AS list
          FROM employers)
),

-- The required fields of each kind of object, and those that are missing or malformed.
required(holder, name, form) AS (
    VALUES ('change', 'vedtaksperiodeId', 'text'), ('change', 'fødselsnummer', 'text'),
           ('change', 'organisasjonsnummer', 'text'), ('change', 'gjeldendeTilstand', 'text'),
           ('change', '@opprettet', 'time'),
           ('discard', 'vedtaksperiodeId', 'text'),
           ('snapshot', 'fødselsnummer', 'text'), ('snapshot', '@opprettet', 'time'),
           ('snapshot', '@id', 'uuid'), ('snapshot', 'arbeidsgivere', 'array'),
           ('employer', 'organisasjonsnummer', 'text'), ('employer', 'vedtaksperioder', 'array'),
           ('employer', 'forkastedeVedtaksperioder', 'array'),
           ('employer', 'utbetalinger', 'array'),
           ('vedtaksperioder', 'id', 'text'), ('vedtaksperioder', 'tilstand', 'text'),
           ('vedtaksperioder', 'oppdatert', 'time'),
           ('forkastedeVedtaksperioder', 'id', 'text'),
           ('forkastedeVedtaksperioder', 'tilstand', 'text'),
           ('forkastedeVedtaksperioder', 'oppdatert', 'time'),
           ('utbetalinger', 'id', 'text'), ('utbetalinger', 'type', 'text'),
           ('utbetalinger', 'status', 'text'), ('utbetalinger', 'oppdatert', 'time')
),
objects AS (
    SELECT seq, kind, kind AS holder, '' AS prefix, doc AS node FROM messages
    UNION ALL
    SELECT seq, 'snapshot', 'employer', format('arbeidsgivere[{}].', employer_index), employer
    FROM employers
    UNION ALL
    SELECT seq, 'snapshot', list,
           format('arbeidsgivere[{}].{}[{}].', employer_index, list, element_index), element
    FROM elements
),
problems AS (
    SELECT seq, kind, prefix || name AS path, if(value IS NULL, 'missing', 'malformed') AS problem
    FROM (SELECT *, node ->> ('/' || name) AS value FROM objects JOIN required USING (holder))
    WHERE value IS NULL OR NOT CASE form
        WHEN 'array' THEN json_type(node, '/' || name) = 'ARRAY'
        WHEN 'uuid' THEN length(value) <= 36
            AND regexp_full_match(value, '[0-9a-fA-F]+(-[0-9a-fA-F]+){4}')
        WHEN 'time' THEN try_cast(value[:10] AS DATE) IS NOT NULL
            AND regexp_full_match(value,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
        ELSE true END
),
valid AS (
    SELECT * FROM messages ANTI JOIN problems USING (seq) WHERE kind NOT IN ('other', 'unreadable')
),

-- The upserts, deletes and listed payments of the valid messages.
carried AS (
    SELECT * EXCLUDE (time),
           try_cast(time[:16] || ':' || rpad(time[18:19], 2, '0') || '.' || rpad(time[21:26], 6,
               '0')
                    AS TIMESTAMP) AS changed_at,
           try_cast(rpad(time[21:], 9, '0') AS BIGINT) AS changed_nanos
    FROM (
        SELECT seq, 0 AS position, kind, if(kind = 'change', 'upsert', 'delete') AS action,
               doc ->> '/vedtaksperiodeId' AS case_id, doc ->> '/fødselsnummer' AS person_id,
               doc ->> '/organisasjonsnummer' AS employer_id,
               if(kind = 'change', doc ->> '/gjeldendeTilstand', NULL) AS state,
               if(kind = 'change', doc ->> '/@opprettet', NULL) AS time, arrived_at, arrived_local
        FROM valid WHERE kind <> 'snapshot'
        UNION ALL
        SELECT seq,
               (row_number() OVER (PARTITION BY seq, list = 'utbetalinger'
                                   ORDER BY employer_index, list DESC, element_index) - 1)::INT,
               kind,
               CASE list WHEN 'vedtaksperioder' THEN 'upsert' WHEN 'utbetalinger' THEN 'payment'
                         ELSE 'delete' END,
               element ->> '/id', person_id, employer_id,
               CASE list WHEN 'vedtaksperioder' THEN element ->> '/tilstand'
                         WHEN 'utbetalinger' THEN element ->> '/status' END,
               if(list = 'forkastedeVedtaksperioder', NULL, element ->> '/oppdatert'),
               arrived_at, arrived_local
        FROM valid JOIN elements USING (seq)
    )
),
mutations AS (SELECT * FROM carried WHERE action <> 'payment'),
changes AS (SELECT * FROM mutations WHERE kind = 'change'),
deletes AS (SELECT * FROM mutations WHERE action = 'delete'),

-- The replay onto the stored cases: each case's row before and after every mutation.
stored_upserts AS (
    SELECT NULL::BIGINT AS seq, 'upsert' AS action,
           case_id, person_id, employer_id, state, changed_at, changed_nanos
    FROM stored_cases
),
replayed AS (
    SELECT *, lag(after) OVER (PARTITION BY case_id ORDER BY step) AS before
    FROM (
        SELECT *,
               arg_max({'person_id': person_id, 'employer_id': employer_id, 'state': state,
                        'changed_at': changed_at, 'changed_nanos': changed_nanos},
                       [epoch_us(changed_at), changed_nanos, -step])
                   FILTER (action = 'upsert') OVER (PARTITION BY case_id, life ORDER BY step)
                       AS after
        FROM (
            SELECT *, row_number() OVER in_log AS step,
                   count_if(action = 'delete') OVER in_log AS life
            FROM (FROM mutations UNION ALL BY NAME FROM stored_upserts)
            WINDOW in_log AS (PARTITION BY case_id ORDER BY seq NULLS FIRST, position)
        )
    )
),
effects AS (
    SELECT *,
           CASE WHEN action = 'delete' THEN if(before IS NULL, 'absent', 'deleted')
                WHEN before IS NULL THEN 'inserted'
                WHEN before <> after THEN 'replaced'
                WHEN before.changed_at = changed_at AND before.changed_nanos = changed_nanos
                    THEN 'tied'
                ELSE 'outdated' END AS effect
    FROM replayed WHERE seq IS NOT NULL
),
final_cases AS (
    SELECT case_id, after.*
    FROM (FROM replayed QUALIFY step = max(step) OVER (PARTITION BY case_id))
    WHERE after IS NOT NULL
),

-- Each case's distinct changes in business time, with the stay that each one starts.
history AS (
    SELECT *, row_number() OVER in_time AS step, lead(state) OVER in_time AS next_state,
           lead(changed_at) OVER in_time AS left_at,
           epoch_us(lead(changed_at) OVER in_time) - epoch_us(changed_at) AS micros
    FROM (FROM changes
          QUALIFY seq = min(seq) OVER (PARTITION BY case_id, state, changed_at, changed_nanos))
    WINDOW in_time AS (PARTITION BY case_id ORDER BY changed_at, changed_nanos, seq)
),

-- Each reminder once, and the change that answered it.
reminders AS (SELECT DISTINCT * FROM sent_reminders),
answers AS (
    SELECT r.*, c.seq AS answer_seq, c.state AS answer_state, c.changed_at AS answered_at
    FROM reminders r
    LEFT JOIN changes c ON c.case_id = r.case_id AND c.state <> r.state
        AND c.changed_at > r.sent_at AND c.changed_at <= r.sent_at + INTERVAL 1 HOUR
    QUALIFY row_number()
        OVER (PARTITION BY reminder_id ORDER BY c.changed_at, c.changed_nanos, c.seq) = 1
),

-- The persons and payments after their feeds.
tracked_persons AS (
    SELECT person_id,
           if(outcome = 'kept', last_activity_at, active_at) AS last_activity_at,
           if(outcome = 'kept', next_reminder_at, active_at + INTERVAL 7 DAY) AS next_reminder_at,
           outcome
    FROM (
        SELECT *, CASE WHEN last_activity_at IS NULL THEN 'inserted'
                       WHEN active_at > last_activity_at THEN 'updated' ELSE 'kept' END AS outcome
        FROM stored_persons
        FULL JOIN (SELECT person_id, max(changed_at) AS active_at FROM changes GROUP BY ALL)
            USING (person_id)
    )
),
usable_payment_changes AS (
    FROM payment_changes
    WHERE COLUMNS(*) IS NOT NULL AND payment_type IN (FROM payment_types)
      AND length(payment_id) <= 36
      AND regexp_full_match(payment_id, '[0-9a-fA-F]+(-[0-9a-fA-F]+){4}')
),
tracked_payments AS (
    FROM (FROM stored_payments UNION ALL BY NAME FROM usable_payment_changes)
    QUALIFY row_number() OVER (PARTITION BY payment_id
                               ORDER BY changed_at DESC, changed_nanos DESC,
                               change_id NULLS FIRST) = 1
),

-- One row per base time in use and per hour draw: the deadlines first_at to last_at,
-- a minute apart.
bases AS (
    SELECT state, base, nanos, coalesce(policy, 'night') AS policy, min_hours, max_hours,
           isodow(base) <= 5 AND base::TIME >= '06:00' AND
               (base::TIME < '20:59:59' OR base::TIME = '20:59:59' AND nanos = 0) AS is_open,
           base - to_minutes(minute(base)) AS minute_zero
    FROM (SELECT state, changed_at AS base, changed_nanos AS nanos FROM changes
          UNION SELECT state, changed_at, changed_nanos FROM stored_cases
          UNION SELECT state, sent_at, 0 FROM sent_reminders)
    LEFT JOIN state_policies USING (state)
),
allowed AS (
    SELECT *, first_at + to_minutes(if(policy IN ('never', 'fixed') OR policy = 'business'
               AND is_open,
                                       0, 59)) AS last_at
    FROM (
        SELECT state, base, nanos, policy, is_open, unnest(CASE
            WHEN policy = 'never' THEN [TIMESTAMP '9999-01-01']
            WHEN policy = 'fixed' OR policy = 'business' AND is_open THEN [base + INTERVAL 1 HOUR]
            WHEN policy = 'business' THEN
                [[opening FOR opening IN [base::DATE + to_hours(24 * d + 6) FOR d IN range(5)]
                  IF opening > base AND isodow(opening) <= 5][1] + to_hours(h) FOR h IN [0, 1]]
            WHEN policy = 'spread' THEN
                [minute_zero + to_hours(h) FOR h IN generate_series(min_hours, max_hours)]
            ELSE [minute_zero + to_hours(12 + if(h >= 18, abs((hour(base) + 12) % 24 - h),
                                                 24 - abs((hour(base) + 12) % 24 - h)))
                  FOR h IN range(6) || range(18, 24)] END) AS first_at
        FROM bases
    )
)
