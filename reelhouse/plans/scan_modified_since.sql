-- Film rows changed strictly after 2026-01-01, as stored.
SELECT * FROM film_work WHERE modified > TIMESTAMPTZ '2026-01-01 00:00:00+00'
