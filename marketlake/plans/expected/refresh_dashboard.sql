SELECT tab, place::INT AS "position", label, series, amount::DOUBLE AS value
FROM (
    SELECT 'q1_ticket_por_estado',
        row_number() OVER (ORDER BY avg_ticket DESC NULLS LAST, customer_state NULLS FIRST),
        customer_state, NULL, avg_ticket
    FROM ({ticket_by_state})
    UNION ALL SELECT 'q2_reviews_negativas',
        row_number() OVER (ORDER BY negative_rate_pct DESC, category NULLS FIRST),
        category, NULL, negative_rate_pct
    FROM ({negative_reviews_by_category})
    UNION ALL SELECT 'q3_entrega_vs_score', row_number() OVER (ORDER BY min_days),
        delivery_bucket, NULL, avg_review_score
    FROM ({delivery_vs_score})
    UNION ALL SELECT 'q4_top_vendedores',
        row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id,
            seller_city NULLS FIRST, seller_state NULLS FIRST),
        left(seller_id, 12), NULL, total_revenue
    FROM ({top_sellers})
    UNION ALL SELECT 'q5_ordenes_mes_categoria',
        row_number() OVER (ORDER BY year_month, total_orders DESC, category NULLS FIRST),
        year_month, category, total_orders
    FROM monthly_orders
) AS tabs (tab, place, label, series, amount)
WHERE place <= 50
