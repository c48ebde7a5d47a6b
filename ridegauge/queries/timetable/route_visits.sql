-- uses: stage_stop_times, stage_trips
SELECT * FROM stage_stop_times JOIN stage_trips USING (trip_id)
