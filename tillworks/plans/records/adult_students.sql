SELECT name, gender, age FROM students WHERE age >= 18
