-- Terms shared by the reports' statements, for the default day 2024-06-01.
WITH RECURSIVE
audiences AS (SELECT CAST(unnest(range(1, 6)) AS INT) AS audience),

round_steps AS (
    SELECT 1 AS round_no, CAST(unnest([1] || range(3, 61, 3)) AS INT) AS step
    UNION ALL
    SELECT 2, CAST(unnest(range(30, 58, 3)) AS INT)
),

label_rows(round_no, label_row) AS (VALUES (1, 3), (2, 14)),

-- Cell texts that stand for a missing value.
missing_texts AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS missing
),

-- The live worksheet's offer, or null, for every audience and reachable step.
live_offers AS (
    SELECT round_no, audience, step,
           CASE WHEN cell NOT IN (SELECT missing FROM missing_texts) THEN cell END AS offer
    FROM (
        SELECT round_no, audience, step,
               body.cells[list_position(labels.cells, step || ' день')] AS cell
        FROM round_steps
        JOIN label_rows USING (round_no)
        JOIN audiences ON true
        JOIN offer_sheet labels ON labels.row_no = label_row
        LEFT JOIN offer_sheet body ON body.row_no = label_row + audience
    )
),

saves AS (SELECT DISTINCT path, saved_at FROM offer_versions),

saved_labels AS (
    SELECT path, saved_at, round_no, label_row, CAST(split_part(cell, ' ', 1) AS INT) AS step,
           min(column_no) AS column_no, count(*) AS label_count
    FROM (
        SELECT path, saved_at, round_no, label_row,
               unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
        FROM offer_versions JOIN label_rows ON row_no = label_row
    )
    WHERE regexp_full_match(cell, '[1-9][0-9]{0,2} день')
    GROUP BY ALL
),

-- Every save's offer, or null, for every audience and labelled step.
saved_offers AS (
    SELECT l.path, l.saved_at, round_no, audience, step,
           CASE WHEN cells[column_no] NOT IN (SELECT missing FROM missing_texts)
                THEN cells[column_no] END AS offer
    FROM saved_labels l
    JOIN audiences ON true
    LEFT JOIN offer_versions v
        ON v.path = l.path AND v.saved_at = l.saved_at AND row_no = label_row + audience
),

-- Every combination of rows that ties a directory row to an online order.
links AS (
    SELECT c.push_id, c.createdate, card_number, id_check, r.check_time,
           s.loaded_at AS sale_loaded_at,
           greatest(c.loaded_at, r.loaded_at, s.loaded_at) AS complete_at
    FROM client_cards c JOIN receipts r USING (card_number) JOIN online_sales s USING (id_check)
),

-- With a null row if a card without an account bought online.
all_buyers AS (SELECT DISTINCT push_id FROM links),

buyers AS (
    SELECT push_id, min(check_time) AS first_purchase_at, min(complete_at) AS known_at
    FROM links
    WHERE push_id IS NOT NULL
    GROUP BY push_id
),

enrolled AS (
    SELECT DISTINCT push_id, CAST((push_id % 5 + 5) % 5 + 1 AS INT) AS audience
    FROM registry
    WHERE push_id IS NOT NULL
),

holdings AS (
    SELECT DISTINCT push_id, card_number
    FROM client_cards
    WHERE push_id IS NOT NULL AND card_number IS NOT NULL
),

signups AS (
    SELECT DISTINCT push_id, createdate,
           CAST((push_id % 5 + 5) % 5 + 1 AS INT) AS audience,
           CAST(DATE '2024-06-01' - CAST(createdate AS DATE) AS INT) AS calendar_age,
           CAST(floor((epoch_us(TIMESTAMP '2024-06-01') - epoch_us(createdate)) / 86400e6) AS INT)
               AS elapsed_age
    FROM client_cards
    WHERE push_id IS NOT NULL AND createdate IS NOT NULL
),

enrolled_today AS (
    SELECT push_id FROM enrolled UNION SELECT push_id FROM signups WHERE calendar_age = 1
),

-- The sign-ups in each round's window today, with their step and offer, if any.
in_window AS (
    SELECT round_no, push_id, createdate, age_days, audience, step, offer
    FROM (
        SELECT 1 AS round_no, push_id, createdate, calendar_age AS age_days, audience,
               CASE WHEN age_days = 1 OR (age_days BETWEEN 3 AND 60 AND age_days % 3 = 0)
                    THEN age_days END AS step
        FROM signups
        WHERE createdate > TIMESTAMP '2024-04-01'
        UNION ALL
        SELECT 2, push_id, createdate, elapsed_age, audience,
               CASE WHEN elapsed_age % 6 = 0 THEN elapsed_age // 2 END
        FROM signups
        WHERE createdate > TIMESTAMP '2024-02-02' AND createdate < TIMESTAMP '2024-04-02'
    )
    LEFT JOIN live_offers USING (round_no, audience, step)
),

-- Those of enrolled non-buyers, if null buyers have no effect.
unblocked_today AS (
    SELECT *
    FROM in_window SEMI JOIN enrolled_today USING (push_id) ANTI JOIN buyers USING (push_id)
),

candidates_today AS (
    SELECT * FROM unblocked_today WHERE push_id NOT IN (SELECT push_id FROM all_buyers)
),

messages_today AS (SELECT * FROM candidates_today WHERE offer IS NOT NULL),

-- Every step with an offer that a sign-up reaches.
schedule AS (
    SELECT push_id, createdate, audience, round_no, step, offer,
           CAST(createdate AS DATE) + CASE
               WHEN round_no = 1 THEN step
               WHEN createdate = CAST(createdate AS DATE) THEN 2 * step
               ELSE 2 * step + 1
           END AS due_date
    FROM signups JOIN live_offers USING (audience)
    WHERE offer IS NOT NULL
      AND NOT (round_no = 2 AND step = 30 AND createdate = CAST(createdate AS DATE))
),

runs AS (
    SELECT CAST(day AS DATE) AS run_date, day + INTERVAL 6 HOUR AS started_at
    FROM generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-06-01', INTERVAL 1 DAY) days(day)
),

-- The sign-ups of non-buyers as each past run saw them.
seen_by_run AS (
    SELECT DISTINCT run_date, push_id, createdate,
           run_date - CAST(createdate AS DATE) AS calendar_age,
           floor((epoch_us(CAST(run_date AS TIMESTAMP)) - epoch_us(createdate)) / 86400e6)
               AS elapsed_age
    FROM runs JOIN client_cards ON loaded_at < started_at LEFT JOIN buyers USING (push_id)
    WHERE push_id IS NOT NULL AND createdate > run_date - 120
      AND (known_at IS NULL OR known_at >= started_at)
),

contacts AS (
    SELECT run_date, round_no, push_id, createdate, audience, o.step, offer
    FROM (
        SELECT *, 1 AS round_no, calendar_age AS step FROM seen_by_run
        UNION ALL
        SELECT *, 2, elapsed_age / 2 FROM seen_by_run WHERE createdate < run_date - 60
    ) seen
    JOIN live_offers o USING (round_no, step)
    WHERE audience = (push_id % 5 + 5) % 5 + 1 AND offer IS NOT NULL AND EXISTS (
        SELECT 1 FROM seen_by_run earlier
        WHERE earlier.push_id = seen.push_id AND earlier.calendar_age = 1
          AND earlier.run_date <= seen.run_date
    )
),

customers AS (
    SELECT push_id, audience, first_purchase_at,
           min(createdate) AS signed_up_at,
           CAST(signed_up_at AS DATE) AS signup,
           CAST(first_purchase_at AS DATE) - signup AS delay,
           push_id IN (SELECT push_id FROM enrolled) AS is_enrolled
    FROM signups LEFT JOIN buyers USING (push_id)
    GROUP BY push_id, audience, first_purchase_at
),

conversion_counts AS (
    SELECT a.audience, horizon_days, count(push_id) AS customers,
           count(*) FILTER (delay <= horizon_days) AS converted
    FROM audiences a
    JOIN (VALUES (7), (30), (60), (120)) horizons(horizon_days) ON true
    LEFT JOIN customers c
        ON c.audience = a.audience AND is_enrolled AND coalesce(delay, 1) >= 1
       AND signup + horizon_days < DATE '2024-06-01'
    GROUP BY ALL
),

current_receipts AS (
    SELECT *,
           id_check IN (SELECT id_check FROM online_sales WHERE id_check IS NOT NULL) AS is_online
    FROM receipts
    WHERE id_check IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_check, card_number
        ORDER BY loaded_at DESC, amount DESC NULLS LAST, check_time DESC NULLS LAST
    ) = 1
),

neighbors AS (
    SELECT DISTINCT a.push_id, b.push_id AS neighbor
    FROM holdings a JOIN holdings b USING (card_number)
    WHERE a.push_id <> b.push_id
),

connected(push_id, other) AS (
    SELECT DISTINCT push_id, push_id FROM client_cards WHERE push_id IS NOT NULL
    UNION
    SELECT c.push_id, neighbor FROM connected c JOIN neighbors n ON n.push_id = c.other
),

households AS (SELECT push_id, min(other) AS cluster_id FROM connected GROUP BY push_id)
