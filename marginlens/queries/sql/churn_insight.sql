WITH segments AS {customer_segments} SELECT * FROM {lapsed_customers}
