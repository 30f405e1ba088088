-- Row count and control total of each standard report.
SELECT *
FROM (
    SELECT 'top_funds_by_aum', count(*), sum(aum_crore)::DOUBLE FROM top_funds_by_aum
    UNION ALL
    SELECT 'monthly_avg_nav', count(*), sum(avg_nav)::DOUBLE FROM monthly_avg_nav
    UNION ALL
    SELECT 'sip_yoy_growth', count(*), sum(prev_year_inflow_crore)::DOUBLE FROM sip_yoy_growth
    UNION ALL
    SELECT 'transactions_by_state', count(*), sum(total_amount_inr)::DOUBLE FROM transactions_by_state
    UNION ALL
    SELECT 'low_expense_funds', count(*), sum(expense_ratio_pct)::DOUBLE FROM low_expense_funds
    UNION ALL
    SELECT 'top_investors', count(*), sum(total_invested_inr)::DOUBLE FROM top_investors
    UNION ALL
    SELECT 'transactions_by_type', count(*), sum(avg_amount_inr)::DOUBLE FROM transactions_by_type
    UNION ALL
    SELECT 'holdings_by_sector', count(*), sum(total_market_value_cr)::DOUBLE FROM holdings_by_sector
    UNION ALL
    SELECT 'transactions_by_demographic', count(*), sum(avg_amount_inr)::DOUBLE FROM transactions_by_demographic
    UNION ALL
    SELECT 'high_alpha_low_beta', count(*), sum(alpha)::DOUBLE FROM high_alpha_low_beta
) AS totals (report, result_rows, control_total)
