SELECT TIMESTAMPTZ '2026-08-06 00:00:00+00' AS start_date, TIMESTAMPTZ 'infinity' AS delivered_before
