SELECT fetch_date AS "数据获取日期", film_date AS "票房日期", cinema_code AS "影城编码",
       cinema_name AS "影城", compete_cinema_code AS "竞对影城编码", compete_cinema_name AS "竞对影城",
       film_name AS "影片", bo AS "票房/元", people AS "人数", session AS "场次", occupancy AS "上座率",
       avg_price AS "平均票价", cinema_session AS "影院总场次", session_percent AS "影片场次占比",
       avg_session AS "以往场次上限"
FROM report_history
