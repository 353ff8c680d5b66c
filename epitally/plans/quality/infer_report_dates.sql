-- uses: report_labels AS labels, label_readings
WITH used AS (
    SELECT country_region, date_label, count(*) AS deliveries FROM case_reports GROUP BY ALL
), voted AS (
    SELECT *, if(shape IS NULL, NULL, count(*) FILTER (day_first IS NULL) OVER alike)
                  AS month_first_votes,
           if(shape IS NULL, NULL, count(*) FILTER (month_first IS NULL) OVER alike)
               AS day_first_votes
    FROM used LEFT JOIN label_readings USING (date_label)
    WINDOW alike AS (PARTITION BY country_region, shape)
)
SELECT country_region, date_label, deliveries, shape, month_first_votes, day_first_votes,
       (month_first != day_first) IS TRUE AS is_ambiguous,
       if(day_first_votes > month_first_votes,
          coalesce(day_first, month_first), coalesce(month_first, day_first)) AS report_date
FROM voted
