-- Persons aged 18 or more with their text line.
SELECT person_id, age, name,
       'Person{age=' || CAST(age AS VARCHAR) || ', name=''' || coalesce(name, 'null') || '''}' AS line
FROM persons WHERE age >= 18
