WITH s AS {{scored_works}}
SELECT a.work_id, a.author_id, a.author_pos, a.is_corresponding, a.countries, s.year, s.norm_cites
FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
