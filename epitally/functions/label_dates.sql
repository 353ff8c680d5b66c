-- The day that each date_label in `labels` names, or null.
WITH parts AS (
    SELECT date_label, list_transform(regexp_split_to_array(date_label, '[/-]'),
                                      lambda part: try_cast(part AS INT)) AS n
    FROM (SELECT DISTINCT date_label FROM labels)
)
SELECT date_label,
       CASE WHEN date_label SIMILAR TO '\d{1,2}/\d{1,2}/\d{2}'
                THEN coalesce(try(make_date(2000 + n[3], n[1], n[2])),
                              try(make_date(2000 + n[3], n[2], n[1])))
            WHEN date_label SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND n[3] > 0
                THEN try(make_date(n[3], n[1], n[2]))
            WHEN date_label SIMILAR TO '\d{4}-\d{2}-\d{2}' AND n[1] > 0
                THEN try(make_date(n[1], n[2], n[3]))
       END AS report_date
FROM parts
