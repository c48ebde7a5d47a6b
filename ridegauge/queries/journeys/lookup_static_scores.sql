-- uses: route_explanations, requested_rides
SELECT * FROM route_explanations SEMI JOIN requested_rides USING (route_id)
