-- The flagged cash balances of each series, from the newest.
SELECT *, if(position = 1, 'Y', 'N') AS is_latest_balance
FROM (
    SELECT valuation_id, account_nk, valuation_date_type, source_system, effective_date,
           row_number() OVER (PARTITION BY account_nk, valuation_date_type, source_system
                              ORDER BY effective_date DESC NULLS LAST, valuation_id DESC) AS position
    FROM valuations
    WHERE valuation_entity_type = 'CASH_BALANCE' AND is_current = 'Y' AND is_latest_balance = 'Y'
)
