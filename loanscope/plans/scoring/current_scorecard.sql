SELECT * FROM scorecards ORDER BY scorecard_id DESC LIMIT 1
