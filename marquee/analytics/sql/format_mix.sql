WITH tagged AS (
    SELECT clean_title, bo, people, count(*) OVER (PARTITION BY clean_title) AS film_rows,
           list_distinct([
               nullif(translate(regexp_replace(tag[2:-2], '[\p{Z}\x09-\x0D\x1C-\x1F\x85]', '', 'g'),
                                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
               FOR tag IN regexp_extract_all(film_name, '（[^）\n]*）|\([^)\n]*\)')]) AS tags
    FROM parsed_exports
    WHERE fetch_date = film_date + 1 AND vista_cinema_name <> '' AND status = '开启'
      AND is_latest = '是' AND clean_title IS NOT NULL
)
SELECT clean_title AS film_name, tag, count(*) AS session,
       coalesce(sum(t.bo), 0)::DECIMAL(28, 2) AS bo, coalesce(sum(t.people), 0)::BIGINT AS people,
       coalesce(sum(t.bo), 0)::DOUBLE / nullif(sum(t.people), 0) AS avg_price,
       count(*) / film_rows AS film_share
FROM (SELECT *, unnest(if(len(tags) = 0, [''], tags)) AS tag FROM tagged) t
GROUP BY clean_title, tag, film_rows
