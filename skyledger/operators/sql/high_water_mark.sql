SELECT max(event_date) AS watermark FROM curated
