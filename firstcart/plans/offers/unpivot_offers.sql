SELECT path, saved_at, round_no, audience, step, offer FROM saved_offers
