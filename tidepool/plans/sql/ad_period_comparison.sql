-- Each order's ad amount in a period (both days inclusive) against the period of equal length before it.
SELECT
  order_id,
  sum(CASE WHEN date >= :from_date THEN amt ELSE 0D END) AS amt,
  count_if(date >= :from_date) AS n,
  sum(CASE WHEN date < :from_date THEN amt ELSE 0D END) AS prev_amt,
  count_if(date < :from_date) AS prev_n
FROM IDENTIFIER(:ads)
WHERE date BETWEEN date_sub(:from_date, datediff(:to_date, :from_date) + 1) AND :to_date
GROUP BY order_id
