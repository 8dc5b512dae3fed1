-- Rows of the commits made after the follower's first launch (commits 720 onward).
SELECT commit_id, random_text, event_time FROM append_rows WHERE commit_id >= 720
