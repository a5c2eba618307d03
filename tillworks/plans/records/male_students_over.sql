SELECT name, gender, age FROM students WHERE age > 19 AND gender = '男'
