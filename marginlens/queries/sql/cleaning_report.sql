WITH rejected AS MATERIALIZED {rejected_orders}, filled AS MATERIALIZED {fill_missing_regions}, counters AS (
    SELECT (SELECT count(*) FROM raw_orders) AS rows_in,
        (SELECT count(*) FROM rejected WHERE reject_reason = 'unrecoverable') AS rows_dropped_unrecoverable,
        (SELECT count(*) FROM rejected WHERE reject_reason = 'bad_date') AS rows_dropped_bad_dates,
        (SELECT count(*) FROM rejected WHERE reject_reason = 'duplicate') AS duplicates_removed,
        count(*) FILTER (s.quantity < 0) AS negative_quantities_fixed,
        count(t.unit_price) - count(s.unit_price) AS prices_out_of_range_reset,
        count(*) - count(s.unit_price) AS prices_imputed,
        (SELECT count(*) FROM filled WHERE region_source = 'customer') AS regions_filled_by_customer_mode,
        (SELECT count(*) FROM filled WHERE region_source = 'global') AS regions_filled_by_global_mode,
        count(*) FILTER (s.returned AND s.return_reason IS NULL) AS return_reasons_filled_unknown,
        count(*) - count(*) FILTER (s.discount_pct BETWEEN 0 AND 100) AS discounts_filled_or_clipped,
        count(*) AS rows_out
    FROM {surviving_orders} s JOIN {typed_orders} t USING (line_no)
)
SELECT * FROM counters UNPIVOT (n FOR metric IN (COLUMNS(*)))
