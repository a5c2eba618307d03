SELECT age, name FROM students WHERE gender = '男'
