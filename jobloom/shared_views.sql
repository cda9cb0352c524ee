WITH
-- Every postings row, first load and re-scrapes alike, with its time (in UTC) and date parsed.
observations AS (
    SELECT * EXCLUDE (iso),
           try_cast(iso.clock AS TIMESTAMP) - to_minutes(
               CASE iso.sign WHEN '-' THEN -1 ELSE 1 END
               * (60 * coalesce(try_cast(iso.hours AS INT), 0) + coalesce(try_cast(iso.minutes AS INT), 0))
           ) AS processed_at,
           try_cast(regexp_extract(first_seen, '^\d{4}-\d\d-\d\d$') AS DATE) AS seen_date
    FROM (
        SELECT *, regexp_extract(
            last_processed_time,
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS iso
        FROM (SELECT * FROM postings UNION ALL BY NAME SELECT * FROM posting_rescrapes)
    )
),
dated_postings AS (
    SELECT *, strftime(processed_at, '%Y-%m-%d') AS last_processed_day
    FROM observations WHERE delivery_day IS NULL
),
prepared AS (
    SELECT * EXCLUDE (is_being_worked, delivery_day, processed_at, seen_date) FROM dated_postings
),
wide AS (
    SELECT * FROM prepared JOIN posting_skills USING (job_link) JOIN posting_summaries USING (job_link)
),
-- The wide rows that the default search finds, and their counts.
searched AS (SELECT * FROM wide WHERE contains(job_title, 'Data Engineer')),
searched_skills AS (
    SELECT skill, count(*) AS skill_count, row_number() OVER (ORDER BY count(*) DESC, skill) AS place
    FROM (SELECT unnest(string_split(job_skills, ',')) AS skill FROM searched) GROUP BY skill
),
searched_companies AS (
    SELECT company, count(*) AS job_count,
           row_number() OVER (ORDER BY count(*) DESC, company NULLS LAST) AS place
    FROM searched GROUP BY company
),
-- Each wide row once per distinct search text that finds it.
found AS (
    SELECT title_input, wide.*
    FROM (SELECT DISTINCT title_input FROM title_searches)
    JOIN (SELECT DISTINCT job_title FROM postings) titles ON job_title LIKE '%' || title_input || '%'
    JOIN wide ON wide.job_title = titles.job_title
),
selections AS (
    SELECT DISTINCT title_input, selected_company FROM title_searches
    WHERE title_input IS NOT NULL AND selected_company <> ''
),
link_spellings AS (
    SELECT DISTINCT job_link, trim(piece, ' ') AS label, lower(trim(piece, ' ')) AS skill
    FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS piece FROM posting_skills)
    WHERE job_link IS NOT NULL AND trim(piece, ' ') <> ''
),
link_skills AS (SELECT DISTINCT job_link, skill FROM link_spellings),
weekly_skills AS (
    SELECT job_link, skill, date_trunc('week', seen_date)::DATE AS week_start
    FROM (SELECT job_link, min(seen_date) AS seen_date FROM dated_postings GROUP BY job_link)
    JOIN link_skills USING (job_link) WHERE seen_date IS NOT NULL
),
dated_links AS (
    SELECT job_link, search_country, seen_date FROM dated_postings
    WHERE job_link IS NOT NULL AND search_country IS NOT NULL AND seen_date IS NOT NULL
),
daily_links AS (
    SELECT search_country, seen_day, count(job_link) AS new_links
    FROM (
        SELECT search_country, unnest(generate_series(
            (SELECT min(seen_date) FROM dated_links), (SELECT max(seen_date) FROM dated_links), INTERVAL 1 DAY
        ))::DATE AS seen_day
        FROM (SELECT DISTINCT search_country FROM dated_links)
    )
    LEFT JOIN (SELECT search_country, job_link, min(seen_date) AS seen_day FROM dated_links GROUP BY ALL)
        USING (search_country, seen_day)
    GROUP BY search_country, seen_day
),
link_starts AS (
    SELECT job_link, search_position, job_level, seen_date FROM dated_postings
    WHERE job_link IS NOT NULL AND seen_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_link ORDER BY seen_date, search_position NULLS LAST, job_level NULLS LAST
    ) = 1
),
visits AS (
    SELECT job_link, status, visited_at,
           max(visited_at) FILTER (status = 'open') OVER (PARTITION BY job_link) AS last_open
    FROM (SELECT *, make_timestamp(epoch_us(checked_at)) AS visited_at FROM posting_checks)
    JOIN link_starts USING (job_link) WHERE visited_at::DATE >= seen_date
),
link_lifetimes AS (
    SELECT job_link, search_position, job_level, closed_at IS NOT NULL AS closed,
           (coalesce(closed_at::DATE, last_open::DATE, seen_date) - seen_date)::INT AS days_open
    FROM link_starts LEFT JOIN (
        SELECT job_link, last_open,
               min(visited_at) FILTER (status = 'closed' AND coalesce(visited_at > last_open, true)) AS closed_at
        FROM visits GROUP BY job_link, last_open
    ) USING (job_link)
),
link_summaries AS (
    SELECT job_link, job_summary FROM posting_summaries
    WHERE job_link IS NOT NULL AND job_summary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY length(job_summary) DESC, job_summary DESC) = 1
),
link_pay AS (
    SELECT job_link, stated.unit AS pay_unit,
           CASE stated.unit WHEN 'hour' THEN 2080 ELSE 1 END AS periods,
           try_cast(replace(stated.one, ',', '') AS DOUBLE) * periods AS one,
           try_cast(replace(stated.two, ',', '') AS DOUBLE) * periods AS two,
           least(one, two) AS yearly_low, greatest(one, two) AS yearly_high
    FROM (
        SELECT job_link, regexp_extract(
            job_summary,
            '\$(\d+(?:,\d{3})*(?:\.\d+)?)(?:(?: - | to )\$(\d+(?:,\d{3})*(?:\.\d+)?))? per (year|hour)',
            ['one', 'two', 'unit']
        ) AS stated
        FROM link_summaries
    )
    WHERE stated.unit <> ''
)
