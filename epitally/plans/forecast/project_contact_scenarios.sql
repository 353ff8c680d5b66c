-- uses: active_cases_and_rates, wide_lines, populations
WITH RECURSIVE days AS (
    SELECT line_id, report_date, population, confirmed, deaths, recovered, active_cases,
           (active_cases > 0 AND confirmed < population) IS TRUE AS is_sound,
           row_number() OVER (PARTITION BY line_id ORDER BY report_date DESC) AS age
    FROM active_cases_and_rates
    JOIN wide_lines l USING (line_id)
    JOIN populations p ON p.place IS NOT DISTINCT FROM l.place
    WHERE l.feed = 'confirmed'
), sums AS (
    SELECT d.line_id,
           greatest(sum(d.confirmed - b.confirmed), 0)
               / sum(b.active_cases * (1 - b.confirmed / b.population)) AS infection_rate,
           greatest(sum(d.deaths - b.deaths), 0) / sum(b.active_cases) AS dying,
           greatest(sum(d.recovered - b.recovered), 0) / sum(b.active_cases) AS recovering
    FROM days d JOIN days b ON b.line_id = d.line_id AND b.age = d.age + 1
    WHERE d.age <= 14 AND d.is_sound AND b.is_sound
    GROUP BY ALL
    HAVING count(*) >= 7
), course AS (
    SELECT line_id, unnest([0, 25, 50]) AS contact_cut, 0 AS horizon, infection_rate,
           dying / greatest(dying + recovering, 1) AS death_rate,
           recovering / greatest(dying + recovering, 1) AS recovery_rate,
           confirmed AS c, deaths AS d, recovered AS r, population AS n
    FROM sums JOIN days USING (line_id)
    WHERE age = 1 AND is_sound
    UNION ALL
    SELECT line_id, contact_cut, horizon + 1, infection_rate, death_rate, recovery_rate,
           c + (n - c) * least(1, (1 - contact_cut / 100) * infection_rate * (c - d - r) / n),
           d + death_rate * (c - d - r), r + recovery_rate * (c - d - r), n
    FROM course
    WHERE horizon < 28
)
SELECT * EXCLUDE (c, d, r, n), c AS confirmed, d AS deaths, r AS recovered,
       c - d - r AS active_cases
FROM course
WHERE horizon > 0
