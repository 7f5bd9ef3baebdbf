-- Per-order summary of distinct payments; primary type = type of the largest payment.
SELECT order_id,
       sum(payment_value) AS total_payment_value,
       count(*)::BIGINT AS payment_record_count,
       max(payment_installments)::BIGINT AS max_payment_installments,
       count(DISTINCT payment_type)::BIGINT AS payment_type_count,
       (array_agg(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential ASC,
                  payment_type DESC NULLS LAST))[1] AS primary_payment_type
FROM (SELECT DISTINCT * FROM order_payments) AS p
GROUP BY order_id
