WITH years AS (
    SELECT unnest(range(year(max(calendar_date)) + 1, year(max(calendar_date)) + 6)) AS number FROM dim_date
), days AS (
    SELECT unnest(generate_series(make_date(number, 1, 1), make_date(number, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years
), fixed AS (
    SELECT unnest([
        make_date(number, 1, 1), make_date(number, 6, 19), make_date(number, 7, 4), make_date(number, 11, 11),
        make_date(number, 12, 25), make_date(number + 1, 1, 1)
    ]) AS d
    FROM years
), holidays AS (
    SELECT d + CASE dayname(d) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END AS d FROM fixed
    UNION
    SELECT d FROM days
    WHERE (month(d), dayname(d), (day(d) + 6) // 7)
            IN ((1, 'Monday', 3), (2, 'Monday', 3), (9, 'Monday', 1), (10, 'Monday', 2), (11, 'Thursday', 4))
        OR (month(d), dayname(d), month(d + 7)) = (5, 'Monday', 6)
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS calendar_date,
    (year(d) + if(month(d) > 6, 1, 0))::INTEGER AS fiscal_year, ((quarter(d) + 1) % 4 + 1)::INTEGER AS fiscal_quarter,
    ((month(d) + 5) % 12 + 1)::INTEGER AS fiscal_month, month(d)::INTEGER AS calendar_month,
    quarter(d)::INTEGER AS calendar_quarter, dayname(d) AS day_of_week,
    isodow(d) < 6 AND d NOT IN (SELECT d FROM holidays) AS is_business_day
FROM days
