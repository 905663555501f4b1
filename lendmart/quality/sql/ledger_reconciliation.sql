-- The values that differ by more than 0.5 from what the month before leads one to expect.
SELECT *
FROM (
    SELECT now.loan_id, now.snapshot_date,
           unnest(['balance', 'overdue', 'installment']) AS check_name,
           unnest([previous.balance::DOUBLE - now.paid_amt::DOUBLE,
                   previous.overdue_amt::DOUBLE + now.due_amt::DOUBLE - now.paid_amt::DOUBLE,
                   previous.installment_num::DOUBLE + 1]) AS expected,
           unnest([now.balance::DOUBLE, now.overdue_amt::DOUBLE, now.installment_num::DOUBLE]) AS actual
    FROM validated_ledger AS now
    JOIN validated_ledger AS previous
        ON previous.loan_id = now.loan_id AND previous.snapshot_date + INTERVAL 1 MONTH = now.snapshot_date
)
WHERE isfinite(expected) AND isfinite(actual) AND abs(actual - expected) > 0.5
