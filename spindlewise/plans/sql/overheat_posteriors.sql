SELECT machine_id, ts, p_bearing, p_filter, p_overheat FROM labelled_post
