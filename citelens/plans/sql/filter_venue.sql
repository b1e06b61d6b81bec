SELECT work_id, year, venue, cited_by_count FROM works
WHERE regexp_matches(coalesce(venue, ''), 'journal', 'i')
