-- Registration-month cohorts and their distinct ordering customers per order month.
WITH c AS (
  SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
  FROM shop_customers
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
)
SELECT c.cohort_month, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       count(DISTINCT o.customer_id) AS active_customers, s.cohort_size
FROM shop_orders o
JOIN c ON c.customer_id = o.customer_id
JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, CAST(date_trunc('month', o.order_date) AS DATE), s.cohort_size
