SELECT arrival_delay, departure_delay, total_delay FROM curated
