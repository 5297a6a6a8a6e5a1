SELECT * FROM first_mentions
