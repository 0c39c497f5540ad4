"""Default job parameters for the current pre-sale campaign."""

from datetime import date

FILM = "雾港纸鸢"
OPENING_FRIDAY = date(2025, 7, 25)

# Default run date for reports built from already loaded tables.
RUN_DATE = date(2025, 7, 22)
# Run date whose snapshot was taken before its data arrived.
PREMATURE_RUN_DATE = date(2025, 7, 21)
# Last run date loaded into tables, and the one whose files await ingestion in the landing area.
LAST_LOADED_DATE = date(2025, 7, 28)
LANDING_DATE = date(2025, 7, 29)
# Screening forecasts start on this run date; later data is excluded from model training.
FIRST_FORECAST_DATE = date(2025, 7, 21)

# The report runs at this hour; competitor rows that arrive later are not included.
REPORT_HOUR = 10
