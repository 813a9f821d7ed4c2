SELECT *, count(*) OVER (PARTITION BY transaction_id) AS versions
FROM fact_revenue
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _loaded_at DESC, division_id DESC, product_id DESC, customer_id DESC, currency_id DESC, date_key DESC,
        gross_amount DESC, return_amount DESC, adjustment_amount DESC, cogs DESC, quantity DESC, is_intercompany DESC,
        is_test_data DESC
)
