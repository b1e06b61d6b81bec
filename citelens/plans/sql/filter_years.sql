SELECT * FROM works WHERE year IS NOT NULL AND year >= 2018
