SELECT fetch_date, film_name, film_name || '预售' || strftime(fetch_date, '%Y-%m-%d') AS subject,
       (sum(count(*)) OVER (ORDER BY fetch_date))::BIGINT AS report_rows,
       (SELECT coalesce(string_agg(mail_addr, ',' ORDER BY mail_addr), '')
        FROM mail_recipients WHERE mail_addr <> '') AS recipients,
       (SELECT count(*) FROM mail_recipients WHERE mail_addr <> '') AS recipient_count
FROM report_history
GROUP BY fetch_date, film_name
