SELECT TIMESTAMPTZ '2026-08-06 00:00:00+00' AS start_date, TIMESTAMPTZ '2026-09-25 02:00:00+00' AS delivered_before
