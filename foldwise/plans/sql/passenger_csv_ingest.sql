SELECT * REPLACE (
    nullif(nullif(full_name, ''), 'NA') AS full_name, nullif(nullif(sex, ''), 'NA') AS sex,
    nullif(nullif(cabin, ''), 'NA') AS cabin, nullif(nullif(embarked, ''), 'NA') AS embarked,
    nullif(age, 'nan') AS age, nullif(fare, 'nan') AS fare)
FROM passengers
