-- Row count and control total of each exploratory analysis.
SELECT *
FROM (
    SELECT 'aum_latest_by_year', count(*), sum(aum_crore)::DOUBLE FROM aum_latest_by_year
    UNION ALL
    SELECT 'sip_inflow_trend', count(*), sum(sip_inflow_crore)::DOUBLE FROM sip_inflow_trend
    UNION ALL
    SELECT 'nav_trend', count(*), sum(nav)::DOUBLE FROM nav_trend
    UNION ALL
    SELECT 'category_inflow_matrix', count(*), sum(net_inflow_crore)::DOUBLE FROM category_inflow_matrix
    UNION ALL
    SELECT 'age_distribution', count(*), sum(txn_count)::DOUBLE FROM age_distribution
    UNION ALL
    SELECT 'sip_ticket_by_age', count(*), sum(median)::DOUBLE FROM sip_ticket_by_age
    UNION ALL
    SELECT 'gender_split', count(*), sum(txn_count)::DOUBLE FROM gender_split
    UNION ALL
    SELECT 'age_gender_activity', count(*), sum(txn_count)::DOUBLE FROM age_gender_activity
    UNION ALL
    SELECT 'payment_mode_counts', count(*), sum(txn_count)::DOUBLE FROM payment_mode_counts
    UNION ALL
    SELECT 'sip_amount_by_state', count(*), sum(amount_inr)::DOUBLE FROM sip_amount_by_state
    UNION ALL
    SELECT 'city_tier_split', count(*), sum(txn_count)::DOUBLE FROM city_tier_split
    UNION ALL
    SELECT 'folio_growth', count(*), sum(total_folios_crore)::DOUBLE FROM folio_growth
    UNION ALL
    SELECT 'nav_return_correlation', count(*), sum(correlation)::DOUBLE FROM nav_return_correlation
    UNION ALL
    SELECT 'equity_sector_allocation', count(*), sum(share_pct)::DOUBLE FROM equity_sector_allocation
    UNION ALL
    SELECT 'expense_vs_return', count(*), sum(return_3yr_pct)::DOUBLE FROM expense_vs_return
    UNION ALL
    SELECT 'sharpe_by_risk_grade', count(*), sum(median)::DOUBLE FROM sharpe_by_risk_grade
) AS totals (analysis, result_rows, control_total)
