SELECT action_id, user_id, action, event_time, arrival_time, props FROM user_actions
