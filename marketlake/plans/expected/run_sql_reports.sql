SELECT
    report,
    (row_number() OVER (
        PARTITION BY report
        ORDER BY if(report = 'payment_methods', row_total, amount) DESC NULLS LAST,
            label NULLS FIRST))::INT AS "position",
    label, amount::DOUBLE AS value, row_total
FROM (
    SELECT 'best_selling_categories', *, total_ventas FROM ({best_selling_categories})
    UNION ALL SELECT 'ticket_by_state_all_orders', * FROM ({ticket_by_state_all_orders})
    UNION ALL SELECT 'rating_by_category', * FROM ({rating_by_category})
    UNION ALL SELECT 'delivery_time_by_state', * FROM ({delivery_time_by_state})
    UNION ALL SELECT 'payment_methods', metodo_pago, valor_total, total_transacciones
        FROM ({payment_methods})
) AS reports (report, label, amount, row_total)
