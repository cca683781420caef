SELECT * FROM build_events
