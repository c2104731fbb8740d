WITH @alert_rows@
SELECT trade_date, stream_id, batch_id, bucket, token, repeat FROM counted_alerts
