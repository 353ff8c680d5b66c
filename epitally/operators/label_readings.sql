-- The shape of each date_label in `labels`, and its day if read month first and day first.
WITH timeless AS (
    SELECT DISTINCT date_label, regexp_replace(lower(date_label),
        '[ t]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
            || '( ?[ap]m)? ?(z|utc|gmt)?([+-]\d\d(:?\d\d)?)?\s*$',
        '') AS text
    FROM labels
), stripped AS (
    SELECT date_label, text
        .regexp_replace('\b((mon|tues|wednes|thurs|fri|satur|sun)day|of)\b', '', 'g')
        .regexp_replace('\b(mon|tues?|wed|thu|thurs?|fri|sat|sun)\b', '', 'g')
        .regexp_replace('(\d)(st|nd|rd|th)\b', '\1', 'g')
        .regexp_replace('\s+', ' ', 'g')
        .regexp_replace('^[ ,.]+|[ ,.]+$', '', 'g')
        .regexp_replace('^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3') AS bare
    FROM timeless
), spaced AS (
    SELECT *, regexp_extract_all(replace(replace(bare, 'september', 'sep'), 'sept', 'sep'),
                                 '[a-z]+|\d+') AS f,
           CASE WHEN len(f) != 3 OR bare NOT SIMILAR TO '[a-z\d][a-z\d ,./_''-]*\d' THEN NULL
                WHEN f[1] SIMILAR TO '\d{4}' THEN concat_ws(' ', f[1], f[2], f[3])
                WHEN f[3] SIMILAR TO '(\d\d){1,2}'
                    THEN concat_ws(' ', lpad(f[3], 4, '20'), f[1], f[2])
           END AS text,
           if(text LIKE '0000%', NULL, text) AS dated,
           try_strptime(dated, ['%Y %b %d', '%Y %B %d', '%Y %m %d'])::DATE AS as_written,
           try_strptime(dated, ['%Y %d %b', '%Y %d %B', '%Y %d %m'])::DATE AS swapped
    FROM stripped
), read AS (
    SELECT date_label, bare,
           CASE WHEN f[1] SIMILAR TO '\d{4}|[a-z]+' THEN [as_written, as_written]
                WHEN f[2] SIMILAR TO '[a-z]+' THEN [swapped, swapped]
                ELSE [as_written, swapped] END AS days
    FROM spaced
)
SELECT date_label, days[1] AS month_first, days[2] AS day_first,
       if(list_count(days) = 0, NULL, bare
           .regexp_replace('[a-z]+', 'MMM', 'g')
           .regexp_replace('\d{4}', 'yyyy', 'g')
           .regexp_replace('\d+', 'n', 'g')) AS shape
FROM read
