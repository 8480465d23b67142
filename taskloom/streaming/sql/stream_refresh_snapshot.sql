-- The stream ends where the batch job does.
{{publish_state_snapshot}}
