SELECT 'Q1' AS query, 'q1_ticket_por_estado' AS folder, count(*) AS row_count
    FROM ({ticket_by_state})
UNION ALL SELECT 'Q2', 'q2_reviews_negativas', count(*) FROM ({negative_reviews_by_category})
UNION ALL SELECT 'Q3', 'q3_entrega_vs_score', count(*) FROM ({delivery_vs_score})
UNION ALL SELECT 'Q4', 'q4_top_vendedores', count(*) FROM ({top_sellers})
UNION ALL SELECT 'Q5', 'q5_ordenes_mes_categoria', count(*) FROM monthly_orders
