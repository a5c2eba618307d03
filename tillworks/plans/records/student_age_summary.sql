SELECT max(age) AS max_age, min(age) AS min_age, avg(age) AS avg_age FROM students
