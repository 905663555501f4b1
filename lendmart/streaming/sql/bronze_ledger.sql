-- The ledger feed's text for the months of the calendar.
SELECT $text(COLUMNS(* EXCLUDE (snapshot_date))), snapshot_date FROM snapshot_filter
