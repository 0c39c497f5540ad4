"""Table schemas, input file headers and report column labels."""

SNAPSHOT_TYPES = {
    "fetch_date": "date",
    "film_date": "date",
    "cinema_code": "string",
    "cinema_name": "string",
    "compete_cinema_code": "string",
    "compete_cinema_name": "string",
    "film_name": "string",
    "bo": "double",
    "people": "bigint",
    "session": "bigint",
    "occupancy": "double",
    "avg_price": "double",
    "cinema_session": "bigint",
    "session_percent": "double",
    "avg_session": "double",
}
SNAPSHOT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SNAPSHOT_TYPES.items())

# Primary key of the history table and sort order of the report.
SNAPSHOT_KEY = [
    "fetch_date",
    "film_name",
    "film_date",
    "cinema_code",
    "compete_cinema_code",
]

# Decimal types for individual and summed amounts, in yuan.
MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

INPUT_SCHEMAS = {
    "screening_exports": (
        "screening_id bigint, file_name string, vista_cinema_name string, film_name string,"
        " show_time string, status string, is_latest string, bo decimal(18,2), people bigint,"
        " seats bigint, occupancy string"
    ),
    "landing_files": "file_path string, content string",
    "competitor_film_feed": (
        "row_id bigint, received_at timestamp_ntz, compete_cinema_code string,"
        " compete_cinema_name string, film_name string, bo string, session string, people string,"
        " avg_price string, occupancy string, film_date string, fetch_date string"
    ),
    "competitor_total_feed": (
        "row_id bigint, received_at timestamp_ntz, compete_cinema_code string,"
        " compete_cinema_name string, session string, film_date string, fetch_date string"
    ),
    "competitor_workbooks": "workbook_id bigint, received_at timestamp_ntz, content binary",
    "own_cinemas": (
        "cinema_code string, cinema_name string, vista_cinema_name string, op_status int"
    ),
    "competitor_links": (
        "cinema_code string, cinema_name string,"
        " compete_cinema_code string, compete_cinema_name string"
    ),
    "session_baselines": "cinema_code string, avg_session double",
    "report_history": SNAPSHOT_SCHEMA,
    "date_rules": "fetch_date date, film_date date",
    "mail_recipients": "mail_addr string",
    "campaign_finals": (
        "statement_id bigint, film_name string, film_date date, cinema_code string,"
        " bo decimal(18,2), people bigint, session bigint"
    ),
    "cinema_halls": "hall_id bigint, cinema_code string, seats bigint",
    "opening_hours": "cinema_code string, weekday int, opens string, closes string",
}

# Flag values of the ticketing system.
STATUS_OPEN = "开启"
STATUS_CLOSED = "关闭"
LATEST_VERSION = "是"

# Headers of the ticketing export.
EXPORT_HEADERS = {
    "screening_id": "场次编号",
    "vista_cinema_name": "影院",
    "film_name": "影片",
    "show_time": "场次时间",
    "status": "场次状态",
    "is_latest": "是否最新",
    "bo": "票房",
    "people": "人数",
    "seats": "总座位数",
}

# Names and headers of the two sheets in a competitor workbook.
FILM_SHEET_NAME = "影院影片数据"
FILM_SHEET_HEADERS = {
    "compete_cinema_code": "影院编码",
    "compete_cinema_name": "影院名称",
    "film_name": "影片",
    "bo": "票房(万)",
    "session": "总场次",
    "people": "总人次",
    "avg_price": "平均票价",
    "occupancy": "上座率",
    "film_date": "票房日期",
    "fetch_date": "获取日期",
}
TOTAL_SHEET_NAME = "影院总场次"
TOTAL_SHEET_HEADERS = {
    "compete_cinema_code": "影院编码",
    "compete_cinema_name": "影院名称",
    "session": "排场数",
    "film_date": "票房日期",
    "fetch_date": "获取日期",
}

# Column labels of the exported report, and the word between film and date in its name.
REPORT_LABELS = {
    "fetch_date": "数据获取日期",
    "film_date": "票房日期",
    "cinema_code": "影城编码",
    "cinema_name": "影城",
    "compete_cinema_code": "竞对影城编码",
    "compete_cinema_name": "竞对影城",
    "film_name": "影片",
    "bo": "票房/元",
    "people": "人数",
    "session": "场次",
    "occupancy": "上座率",
    "avg_price": "平均票价",
    "cinema_session": "影院总场次",
    "session_percent": "影片场次占比",
    "avg_session": "以往场次上限",
}
PRESALE_WORD = "预售"
