WITH segments AS {customer_segments}, kinds (kind, owner, horizon, impact_definition) AS (VALUES
    ('returns_category', 'Merchandising + Vendor QC', 'This week',
        'Refunds plus the cost of written-off goods in the category'),
    ('returns_sku', 'Category merch lead', 'This week', 'Refunds plus the cost of written-off goods for the product'),
    ('seasonal_drop', 'Planning / Merch', 'Next cycle', 'Net revenue of the month before, less the month''s own'),
    ('region_decline', 'Regional ops / Growth', 'This month',
        'Second-half net revenue that the region would have added by keeping its first-half share'),
    ('discount_compression', 'Pricing / Promo', 'Before next peak',
        'November and December net revenue times the margin gap to the rest of the year'),
    ('churn_at_risk', 'CRM / Lifecycle', 'This week', 'Net revenue in the period from customers now At Risk')
)
SELECT * FROM {ranked_findings} JOIN kinds USING (kind)
