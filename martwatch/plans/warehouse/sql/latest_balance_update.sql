-- The valuations after every flagged cash balance with an equally new or newer rival has been demoted.
WITH eligible AS (
    SELECT * FROM valuations
    WHERE valuation_entity_type = 'CASH_BALANCE' AND is_current = 'Y' AND is_latest_balance = 'Y'
), demotions AS (
    SELECT DISTINCT own.valuation_id, true AS demoted
    FROM eligible own JOIN eligible rival USING (account_nk, valuation_date_type, source_system)
    WHERE rival.valuation_id <> own.valuation_id AND rival.effective_date >= own.effective_date
)
SELECT v.* REPLACE (
    if(demoted, 'N', is_latest_balance) AS is_latest_balance,
    if(demoted, TIMESTAMP '2025-03-15', timezone('UTC', updated_time_stamp)) AS updated_time_stamp)
FROM valuations v LEFT JOIN demotions USING (valuation_id)
